"""Schemas and transformations for the zone lookup, golden master and versioned dimension."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.functions.columns import find_column, get_id_column, require_column
from lakewarden.functions.structures import nulls_last_sort_key
from lakewarden.functions.text import first_word, last_word, normalize
from lakewarden.functions.times import timestamp_literal
from lakewarden.operators.dimension.spec import DimensionSpec
from lakewarden.operators.governance import ACTIVE
from lakewarden.operators.matching.golden import match_key, select_survivors
from lakewarden.operators.matching.scoring import STEWARD_REVIEW
from lakewarden.operators.ordering import first_per_key, rank_descending
from lakewarden.operators.quality.orphans import distinct_keys
from lakewarden.sources.feeds import FeedLayout
from lakewarden.sources.files import read_csv
from lakewarden.sources.scratch import materialize

ATTRIBUTES = ("borough", "zone_name", "service_zone")
LOOKUP_COLUMNS = ("locationid", *ATTRIBUTES)
LOOKUP_SCHEMA = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)

ZONE_DIMENSION = DimensionSpec(
    "ZONE", key="location_id", attributes=ATTRIBUTES, surrogate_key="zone_sk"
)
UNTRIMMED_ZONE_DIMENSION = replace(ZONE_DIMENSION, trimmed=False)

ZONE_FEED_LAYOUT = FeedLayout(
    columns={
        "location_id": "locationid",
        "borough": "borough",
        "zone_name": "zone",
        "service_zone": "service_zone",
    },
    id_column="location_id",
)

# Fields from ``build_comparison_records`` that tend to differ between neighbouring zones.
DISTINGUISHING_FIELDS = ("last_word", "qualifiers")

_SURVIVORSHIP_RULE = "min(location_id) per match_key"
# Blocking key for all rows when the lookup has no borough column.
_UNKNOWN_BOROUGH = "UNKNOWN"
# Tokens that distinguish neighbouring zones: compass directions, numbers and Roman numerals.
_QUALIFIER_PATTERN = r"\b(NORTH|SOUTH|EAST|WEST|\d+|[IVX]+)\b"


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV with a header row as strings and standardize its column names.

    The id and name columns are required. Other columns are kept, and unparseable ids become null.
    """
    lookup = read_csv(spark, path, keep_empty_text=True)
    column_mapping = {
        require_column(lookup, "locationid", "location_id"): "locationid",
        require_column(lookup, "zone_name", "zone"): "zone_name",
        **{
            find_column(lookup, name) or name: name
            for name in ("borough", "service_zone")
        },
    }
    lookup = lookup.withColumnsRenamed(column_mapping)
    return lookup.withColumn("locationid", get_id_column(lookup, "locationid"))


def with_match_keys(zones: DataFrame) -> DataFrame:
    """Add ``zone_norm``, ``borough_norm`` and the ``match_key`` used for exact deduplication."""
    has_borough = find_column(zones, "borough")
    normalized_columns = {
        "zone_norm": normalize(F.col("zone_name")),
        "borough_norm": (
            normalize(F.col("borough")) if has_borough else F.lit(_UNKNOWN_BOROUGH)
        ),
    }
    normalized_zones = zones.withColumns(normalized_columns)
    return normalized_zones.withColumn(
        "match_key", match_key("borough_norm", "zone_norm")
    )


def to_match_records(
    keyed_zones: DataFrame, id_column: str = "locationid", **fields: Column
) -> DataFrame:
    """Convert keyed zones to ``(id, block, name)`` match records, plus any extra ``fields``."""
    records = keyed_zones.select(
        id_column, "borough_norm", "zone_norm", *fields.values()
    )
    return records.toDF("id", "block", "name", *fields)


def extract_qualifiers(name: Column) -> Column:
    """Extract qualifier tokens, such as ``NORTH``, from a normalized zone name."""
    return F.array_join(F.regexp_extract_all(name, F.lit(_QUALIFIER_PATTERN)), " ")


def to_zone_pairs(pairs: DataFrame) -> DataFrame:
    """Project scored record pairs onto the column names used by data stewards."""
    return pairs.select(
        "id_a",
        "id_b",
        F.col("name_a").alias("zone_a"),
        F.col("name_b").alias("zone_b"),
        F.col("block").alias("borough"),
        "name_similarity",
        "token_match",
        "match_confidence",
        "decision",
    )


def build_review_queue(zone_pairs: DataFrame, run: RunContext) -> DataFrame:
    """Return the pairs that need steward review, with a ``queue_rank`` by descending confidence."""
    review_pairs = zone_pairs.filter(F.col("decision") == STEWARD_REVIEW)
    queue = review_pairs.withColumn("review_status", F.lit("PENDING"))
    ranked = rank_descending(
        queue.drop("token_match"), "match_confidence", "queue_rank"
    )
    return ranked.withColumn("submitted_at_utc", run.time)


def select_golden_records(keyed_zones: DataFrame, **aggregates: Column) -> DataFrame:
    """Select the surviving zone per match key: the lowest id, with ties broken by attributes."""
    lookup_columns = [name for name in LOOKUP_COLUMNS if name in keyed_zones.columns]
    extra_columns = [
        name
        for name in keyed_zones.columns
        if name not in (*lookup_columns, *aggregates, "match_key")
    ]
    return select_survivors(
        keyed_zones, [*lookup_columns, *extra_columns], **aggregates
    ).withColumns(
        {"mdm_state": F.lit(ACTIVE), "survivorship_rule": F.lit(_SURVIVORSHIP_RULE)}
    )


def select_golden_ids(keyed_zones: DataFrame) -> DataFrame:
    """Return the golden record ids as ``distinct_keys``, without selecting full survivor rows."""
    return distinct_keys(
        keyed_zones.groupBy("match_key").agg(F.min("locationid").alias("id")), "id"
    )


def add_master_timestamps(golden_records: DataFrame, run: RunContext) -> DataFrame:
    """Add the master table's created and updated timestamps."""
    return golden_records.withColumns(
        {"created_at_utc": run.time, "updated_at_utc": run.time}
    )


def preserve_master_timestamps(master: DataFrame, existing: DataFrame) -> DataFrame:
    """Preserve ``created_at_utc`` for existing match keys and ``updated_at_utc`` for unchanged rows."""
    compare_columns = [name for name in LOOKUP_COLUMNS if name in master.columns]
    audit_columns = ["created_at_utc", "updated_at_utc"]
    if not {"match_key", *audit_columns, *compare_columns} <= set(existing.columns):
        return master
    previous_state = F.struct(
        *audit_columns, F.struct(*compare_columns).alias("record")
    )
    previous_by_key = existing.groupBy("match_key").agg(
        F.min(previous_state).alias("_before")
    )
    is_unchanged = F.struct(*compare_columns) == F.col("_before.record")
    preserved_updated_at = F.when(is_unchanged, F.col("_before.updated_at_utc"))
    timestamps = {
        "created_at_utc": F.coalesce("_before.created_at_utc", "created_at_utc"),
        "updated_at_utc": F.coalesce(preserved_updated_at, "updated_at_utc"),
    }
    return (
        master.join(previous_by_key, "match_key", "left")
        .withColumns(timestamps)
        .select(master.columns)
    )


def deduplicate_by_id(zones: DataFrame) -> DataFrame:
    """Keep the first row per non-null id, ordered by attributes with nulls last."""
    zones_with_id = zones.select(*LOOKUP_COLUMNS).filter(F.isnotnull("locationid"))
    return first_per_key(
        zones_with_id, ["locationid"], nulls_last_sort_key(*ATTRIBUTES)
    )


def build_comparison_records(zones: DataFrame) -> DataFrame:
    """Build a match record with comparison fields for each distinct lookup row.

    Empty names are treated as null, so an unnamed zone never matches on a name-derived field.
    """
    name = F.nullif("zone_norm", F.lit(""))
    return to_match_records(
        with_match_keys(zones.select(*LOOKUP_COLUMNS).distinct()),
        first_word=first_word(name),
        last_word=last_word(name),
        qualifiers=extract_qualifiers(name),
        service_zone=F.col("service_zone"),
    )


def find_unmatched_staged_zones(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the latest staged row for each id missing from the lookup."""
    known_ids = materialize(distinct_keys(zones, "locationid")).toDF(ZONE_DIMENSION.key)
    unmatched = staged.filter(F.isnotnull(ZONE_DIMENSION.key)).join(
        known_ids, ZONE_DIMENSION.key, "left_anti"
    )
    age = timestamp_literal(datetime.max) - F.col("ingested_at")
    return first_per_key(
        unmatched, [ZONE_DIMENSION.key], F.struct(age, nulls_last_sort_key(*ATTRIBUTES))
    )
