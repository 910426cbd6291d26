"""Structured Streaming jobs over incoming trips.

None of them uses a watermark: trips arrive weeks late and some timestamps are off by years, so any
watermark would drop valid rows. Each job documents how it keeps its state small instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewarden.context import RunContext
from lakewarden.operators.dimension.as_of import Timeline
from lakewarden.operators.joins import null_safe_anti_join
from lakewarden.operators.quality.orphans import key_uses, not_in_master
from lakewarden.operators.quality.rules import (
    filter_failing_rows,
    passes_all_rules,
    filter_passing_rows,
)
from lakewarden.operators.quality.scorecards import MIN_PASS_RATE, with_gate
from lakewarden.plans.lake import Lake
from lakewarden.session import concurrently
from lakewarden.sources.tables import Table, publish
from lakewarden.streaming.inbox import FileStreamSource, make_upsert_handler
from lakewarden.taxi import trips
from lakewarden.taxi.reports import trip_aggregates
from lakewarden.taxi.trips import DAY, PICKUP, RAW_SCHEMA, ROLES
from lakewarden.taxi.zones import ZONE_DIMENSION


def curate_trips(
    source: FileStreamSource, lookup: DataFrame, lake: Lake, schema: str = RAW_SCHEMA
) -> StreamingQuery:
    """Validate, enrich and quality-check each batch, then append to the curated and quarantine tables.

    The query is stateless, and each batch is published to both tables atomically.
    """

    def process_batch(batch: DataFrame, run: RunContext) -> None:
        if lake.curated.holds(run):
            return
        validated = trips.stamp_validated(
            trips.validate(batch), run, trips.SOURCE_SYSTEM
        )
        rules = trips.quality_rules(validated)
        enriched_failing = trips.stamp_curated(
            trips.enrich_failing(validated, lookup), run
        )
        enriched_by_day = trips.stamp_curated(
            trips.enrich_by_day(validated, lookup), run
        )
        curated = filter_passing_rows(enriched_by_day, rules)
        quarantined = filter_failing_rows(enriched_failing, rules)
        staged_writes = concurrently(
            batch.sparkSession,
            lambda: lake.curated.stage_append(curated, run),
            lambda: lake.quarantine.stage_append(quarantined, run),
        )
        publish(*staged_writes)

    return source.start(source.read(schema), "curate_trips", process_batch)


def monitor_pass_rates(
    source: FileStreamSource,
    target: Table,
    min_pass_rate: float = MIN_PASS_RATE,
    schema: str = RAW_SCHEMA,
) -> StreamingQuery:
    """Upsert the pass rate of raw trips by pickup hour and vendor, with one state row per group."""
    standardized = trips.with_standard_times(source.read(schema))
    counts = standardized.groupBy(F.window(PICKUP.time, "1 hour"), "vendorid").agg(
        F.count("*").alias("total_rows"),
        F.count_if(
            passes_all_rules(standardized, trips.quality_rules(standardized))
        ).alias("passed_rows"),
    )
    hourly_counts = counts.select(
        F.col("window.start").alias("window_start"), *counts.columns[1:]
    )
    upsert = make_upsert_handler(target, ["window_start", "vendorid"])
    return source.start(
        with_gate(hourly_counts, min_pass_rate), "monitor_pass_rates", upsert, "update"
    )


def monitor_orphans(
    source: FileStreamSource,
    known_ids: DataFrame,
    target: Table,
    schema: str = RAW_SCHEMA,
) -> StreamingQuery:
    """Upsert trip counts for each zone id missing from ``known_ids``, a ``distinct_keys`` result.

    References are aggregated before the join with the known ids, so the state is one row per role
    and id, and a hot zone cannot skew the join.
    """
    reference_counts = (
        key_uses(trips.validate(source.read(schema)), ROLES, PICKUP.time)
        .groupBy("orphan_type", "key")
        .agg(
            F.count("*").alias("orphan_count"),
            F.min(PICKUP.time).alias("first_pickup"),
            F.max(PICKUP.time).alias("last_pickup"),
        )
    )
    orphans = not_in_master(reference_counts, known_ids).withColumnRenamed(
        "key", ZONE_DIMENSION.key
    )
    upsert = make_upsert_handler(target, ["orphan_type", ZONE_DIMENSION.key])
    return source.start(orphans, "watch_orphans", upsert, "update")


def maintain_borough_totals(
    source: FileStreamSource,
    timeline: Timeline,
    target: Table,
    schema: str = RAW_SCHEMA,
) -> StreamingQuery:
    """Maintain daily totals by the pickup zone's borough as of the pickup time.

    The target table is the only state: each batch is aggregated and merged into its totals.
    """

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("trip_count", "fare_total"))
        return existing.unionByName(incoming).groupBy(DAY, "borough").agg(*sums)

    def process_batch(batch: DataFrame, run: RunContext) -> None:
        enriched = timeline.attach(
            trips.validate(batch), PICKUP, {"borough": "borough"}
        )
        target.merge(
            enriched.groupBy(DAY, "borough").agg(*trip_aggregates()), merge_totals, run
        )

    return source.start(source.read(schema), "total_by_borough", process_batch)


def deduplicate_trips(
    source: FileStreamSource, target: Table, schema: str = RAW_SCHEMA
) -> StreamingQuery:
    """Append each valid trip once; rows that differ only in ``delivery_date`` are duplicates.

    A state store would have to retain every trip forever, so each batch is anti-joined against the
    target table instead. The table is partitioned by day and duplicates share a pickup day, so only
    the partitions present in the batch are read.
    """

    def process_batch(batch: DataFrame, run: RunContext) -> None:
        if target.holds(run):
            return
        dedup_columns = batch.drop("delivery_date").columns
        first_delivery = F.min("delivery_date").alias("delivery_date")
        validated = trips.validate(batch)
        deduplicated = trips.validate(batch.groupBy(dedup_columns).agg(first_delivery))
        new_trips = null_safe_anti_join(
            deduplicated,
            target.read_partitions_of(validated),
            dedup_columns,
            census=validated,
        )
        target.append(trips.grouped_by_day(new_trips), run)

    return source.start(source.read(schema), "drop_redelivered_trips", process_batch)
