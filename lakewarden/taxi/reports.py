"""Reports that join trips with zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import sum_or_zero
from lakewarden.operators.dimension.as_of import Timeline
from lakewarden.operators.dimension.temporal import get_current_versions
from lakewarden.operators.joins import join_lookup
from lakewarden.operators.ordering import rank_descending
from lakewarden.operators.quality.orphans import key_uses, not_in_master, orphan_type
from lakewarden.operators.quality.rules import passes_all_rules
from lakewarden.operators.skew import skew_join
from lakewarden.session import concurrently
from lakewarden.sources.scratch import materialize
from lakewarden.taxi import trips
from lakewarden.taxi.trips import PICKUP, ROLES
from lakewarden.taxi.zones import ZONE_DIMENSION, select_golden_ids, with_match_keys

# Maps each dimension column to the suffix of the trip column added for each role.
_VERSION_COLUMNS = {
    "zone_sk": "zone_sk",
    "zone_name": "zone",
    "borough": "borough",
    "service_zone": "service_zone",
}


def aggregate_borough_flows(curated: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and mean duration by month and borough pair."""
    month = F.trunc(trips.DAY, "month").alias("pickup_month")
    return curated.groupBy(month, "pu_borough", "do_borough").agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
    )


def reconcile_tiers(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reconcile row counts per delivery: dropped, added by join fan-out, curated and quarantined.

    Fan-out rows are counted but never generated, so trips join only to the lookup's duplicate ids.
    """
    duplicate_ids = materialize(
        lookup.groupBy("locationid").count().filter(F.col("count") > 1)
    )
    joined = join_lookup(
        trips.with_standard_times(raw),
        duplicate_ids,
        "locationid",
        ROLES,
        {"count": "matches"},
    )
    is_valid = passes_all_rules(joined, trips.validation_rules())
    passes_quality = passes_all_rules(joined, trips.quality_rules(joined))
    fanout_factor = F.coalesce("pu_matches", F.lit(1)) * F.coalesce(
        "do_matches", F.lit(1)
    )
    return joined.groupBy("delivery_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_valid).alias("dropped_rows"),
        F.count_if(is_valid).alias("validated_rows"),
        sum_or_zero(F.when(is_valid, fanout_factor - 1)).alias("fanout_rows"),
        sum_or_zero(F.when(is_valid & passes_quality, fanout_factor)).alias(
            "curated_rows"
        ),
        sum_or_zero(F.when(is_valid & ~passes_quality, fanout_factor)).alias(
            "quarantined_rows"
        ),
    )


def rank_missing_zones(
    validated: DataFrame, lookup: DataFrame, staged: DataFrame
) -> DataFrame:
    """Rank zone ids missing from the golden master by trip references, and label each cause."""
    role_conditions = {
        f"{role.name}_refs": F.col("orphan_type") == orphan_type(role) for role in ROLES
    }
    reference_counts = (
        key_uses(validated, ROLES, "delivery_date")
        .groupBy("key")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in role_conditions.items()
            ),
            F.min("delivery_date").alias("first_seen"),
            F.max("delivery_date").alias("last_seen"),
            F.count("*").alias("refs"),
        )
    )
    missing = not_in_master(
        reference_counts, select_golden_ids(with_match_keys(lookup))
    )
    key_sources = (
        lookup.select(F.col("locationid").alias("key"), F.lit(True).alias("in_lookup"))
        .union(staged.select(ZONE_DIMENSION.key, F.lit(False)))
        .groupBy("key")
        .agg(F.bool_or("in_lookup").alias("in_lookup"))
    )
    cause = (
        F.when(F.isnull("key"), "NULL_ID")
        .when(F.col("in_lookup"), "MERGED_AWAY")
        .when(~F.col("in_lookup"), "STAGED")
        .otherwise("UNKNOWN")
    )
    classified = missing.join(key_sources, "key", "left").withColumn("cause", cause)
    ranked = rank_descending(classified, "refs", "impact_rank")
    return ranked.drop("refs", "in_lookup").withColumnRenamed("key", ZONE_DIMENSION.key)


def with_zone_versions(validated: DataFrame, dimension: DataFrame) -> DataFrame:
    """As-of join each trip to the zone versions valid at its pickup and dropoff times."""
    timeline = Timeline(dimension, ZONE_DIMENSION, list(_VERSION_COLUMNS))
    enriched = validated
    for role in ROLES:
        columns = {
            name: role.column(suffix) for name, suffix in _VERSION_COLUMNS.items()
        }
        enriched = timeline.attach(enriched, role, columns, census=validated)
    return enriched


def trip_aggregates() -> list[Column]:
    """Return the ``trip_count`` and ``fare_total`` aggregate expressions."""
    return [F.count("*").alias("trip_count"), F.sum("fare_amount").alias("fare_total")]


def restate_revenue(validated: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate fares by the pickup zone's borough at trip time and its current borough."""
    zone_totals = (
        Timeline(dimension, ZONE_DIMENSION, ["borough"])
        .attach(validated, PICKUP, {"borough": "borough_then"})
        .groupBy(F.col(PICKUP.key).alias(ZONE_DIMENSION.key), "borough_then")
        .agg(*trip_aggregates())
    )
    current_boroughs = get_current_versions(
        dimension, ZONE_DIMENSION, "borough"
    ).withColumnRenamed("borough", "borough_now")
    return (
        zone_totals.join(current_boroughs, ZONE_DIMENSION.key, "left")
        .groupBy("borough_then", "borough_now")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count(ZONE_DIMENSION.key).alias("zone_count"),
            F.sum("fare_total").alias("fare_total"),
        )
        .withColumn("restated", ~F.col("borough_then").eqNullSafe(F.col("borough_now")))
    )


def find_reattributed_trips(
    validated: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Summarize trips whose pickup zone version differs between two snapshots of the same versions.

    Only zones with a changed validity interval, and their trips, are compared.
    """
    columns = [
        ZONE_DIMENSION.key,
        ZONE_DIMENSION.surrogate_key,
        "effective_from",
        "effective_to",
    ]
    before, after = before.select(columns), materialize(after.select(columns))
    changed_versions = (
        before.union(after).groupBy(columns).count().filter(F.col("count") == 1)
    )
    changed_zones = materialize(changed_versions.select(ZONE_DIMENSION.key).distinct())

    def build_timeline(dimension: DataFrame) -> Timeline:
        versions = dimension.join(changed_zones, ZONE_DIMENSION.key, "left_semi")
        return Timeline(
            materialize(versions), ZONE_DIMENSION, [ZONE_DIMENSION.surrogate_key]
        )

    old_timeline, new_timeline = concurrently(
        validated.sparkSession,
        lambda: build_timeline(before),
        lambda: build_timeline(after),
    )
    affected_trips = skew_join(
        validated, changed_zones, {PICKUP.key: ZONE_DIMENSION.key}, "left_semi"
    )
    enriched = old_timeline.attach(
        affected_trips, PICKUP, {"zone_sk": "zone_sk_before"}
    )
    enriched = new_timeline.attach(
        enriched, PICKUP, {"zone_sk": "zone_sk_after"}, census=affected_trips
    )
    return (
        enriched.filter(~F.col("zone_sk_before").eqNullSafe(F.col("zone_sk_after")))
        .groupBy(
            F.col(PICKUP.key).alias(ZONE_DIMENSION.key),
            "zone_sk_before",
            "zone_sk_after",
        )
        .agg(
            *trip_aggregates(),
            F.min(PICKUP.time).alias("first_pickup"),
            F.max(PICKUP.time).alias("last_pickup"),
        )
    )
