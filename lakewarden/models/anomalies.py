"""Trip anomaly scoring based on conditional frequencies.

Each *conditional feature* models one value given others, such as duration given distance. Values
are coarsely binned, and a trip's surprisal is ``-log2`` of its bin's relative frequency among
trips with the same context. All bins are counted in one pass. Unlike distance-based or
forest-based methods, the score comes with an explanation that a data steward can turn into a rule.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.operators.joins import join_lookup
from lakewarden.operators.quality.orphans import key_uses
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize
from lakewarden.taxi.trips import PICKUP, ROLES, duration_min

# Sentinel bins, outside the bin range of any finite number.
_INFINITE_BIN, _NULL_BIN = 4_000, 5_000
_ROUTE_FEATURE = "dropoff_for_pickup"
# Pseudocount added to every context, so that the only trip in a context is not scored as typical.
_SMOOTHING_TRIPS = 8


@dataclass(frozen=True, eq=False)
class _ConditionalFeature:
    """A binned value column, conditioned on at most two other binned columns."""

    name: str
    value: str
    given: tuple[str, ...]

    @property
    def cell(self) -> list[Column]:
        return [
            F.xxhash64(*self.given).alias("_context"),
            F.col(self.value).alias("_bin"),
        ]


_CONDITIONAL_FEATURES = (
    _ConditionalFeature("hour_for_weekday", "_hour", ("_weekday",)),
    _ConditionalFeature("distance_for_route", "_distance", ("_pu_reach", "_do_reach")),
    _ConditionalFeature("duration_for_distance", "_duration", ("_distance",)),
    _ConditionalFeature(
        "fare_for_distance_and_tariff", "_fare", ("_distance", "_tariff")
    ),
    _ConditionalFeature("tip_for_fare", "_tip", ("_fare",)),
    _ConditionalFeature("surcharges_for_distance", "_surcharges", ("_distance",)),
    _ConditionalFeature("total_for_its_parts", "_unexplained", ("_tariff",)),
)


def _log_bin(amount: Column) -> Column:
    """Return a signed log-scale bin index, with two bins per doubling and a central bin for 0."""
    magnitude = (F.log2(0.5 + F.abs(amount)) * 2 + 2.9).try_cast("int")
    magnitude = F.coalesce(magnitude, F.lit(_INFINITE_BIN))
    return (
        F.when(amount.isNull(), _NULL_BIN)
        .when(amount < 0, -magnitude)
        .otherwise(magnitude)
    )


def _with_bins(trips: DataFrame) -> DataFrame:
    """Add the bin columns. A zone's ``reach`` is the mean distance bin of trips to or from it."""
    surcharges = F.col("extra") + F.col("tolls_amount")
    itemized_total = F.col("fare_amount") + F.col("tip_amount") + surcharges
    amounts = {
        "_distance": F.col("trip_distance"),
        "_duration": duration_min(),
        "_fare": F.col("fare_amount"),
        "_tip": F.col("tip_amount"),
        "_surcharges": surcharges,
        "_unexplained": F.col("total_amount") - itemized_total,
    }
    df = trips.withColumns(
        {
            "_hour": F.hour(PICKUP.time),
            "_weekday": F.weekday(PICKUP.time),
            "_tariff": F.col("ratecodeid"),
            "_bins": F.transform(F.array(*amounts.values()), _log_bin),
        }
    ).withColumns({name: F.col("_bins")[index] for index, name in enumerate(amounts)})
    zone_reach = materialize(
        key_uses(df.filter(F.isnotnull("trip_distance")), ROLES, "_distance")
        .groupBy("key")
        .agg(F.round(F.avg("_distance")).cast("int").alias("reach"))
    )
    df = join_lookup(df, zone_reach, "key", ROLES, {"reach": "reach"})
    reach_cols = (role.column("reach") for role in ROLES)
    return df.withColumns(
        {f"_{name}": F.coalesce(name, F.lit(_NULL_BIN)) for name in reach_cols}
    )


def _compute_route_surprisal(trips: DataFrame) -> DataFrame:
    """Return each route's surprisal relative to the mean for trips from the same pickup zone."""
    route_keys = [role.key for role in ROLES]
    route_counts = materialize(
        trips.select(route_keys).dropna().groupBy(route_keys).count()
    )
    mean_log_count = F.sum(F.col("count") * F.log2("count")) / F.sum("count")
    pickup_means = materialize(
        route_counts.groupBy(PICKUP.key).agg(mean_log_count.alias("usual"))
    )
    surprisal = F.round(F.col("usual") - F.log2("count"), 6).alias(_ROUTE_FEATURE)
    return materialize(
        skew_join(route_counts, pickup_means, [PICKUP.key]).select(
            *route_keys, surprisal
        )
    )


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and its top feature, ``unusual_aspect``, to each trip.

    Trips must have standardized timestamps. Scores are bits of surprisal above the average trip,
    so 10 means about a thousand times rarer than usual. ``aspect_score`` is the top feature's
    contribution. Missing values contribute nothing to the score.
    """
    df = _with_bins(trips)
    feature_bins = [
        F.struct(F.lit(i).alias("_aspect"), *feature.cell)
        for i, feature in enumerate(_CONDITIONAL_FEATURES)
    ]
    count = F.col("count")
    by_context = Window.partitionBy("_aspect", "_context")
    by_feature = Window.partitionBy("_aspect")
    # Smooth over adjacent bins; otherwise a value just outside a dense bin would look rare.
    smoothed = (
        count + F.sum(count).over(by_context.orderBy("_bin").rangeBetween(-1, 1))
    ) / 4
    feature_mean = F.sum(count * F.col("bits")).over(by_feature) / F.sum(count).over(
        by_feature
    )
    # The windows run over one row per observed bin combination, not one row per trip.
    surprisals = materialize(
        df.select(F.inline(F.array(*feature_bins)))
        .filter(F.col("_bin") != _NULL_BIN)
        .groupBy("_aspect", "_context", "_bin")
        .count()
        .withColumn(
            "bits",
            F.log2((F.sum(count).over(by_context) + _SMOOTHING_TRIPS) / smoothed),
        )
        .withColumn("bits", F.round(F.col("bits") - feature_mean, 6))
    )
    for index, feature in enumerate(_CONDITIONAL_FEATURES):
        feature_scores = surprisals.filter(F.col("_aspect") == index)
        feature_scores = feature_scores.select(
            "_context", "_bin", F.col("bits").alias(feature.name)
        )
        binned = df.select("*", *feature.cell)
        df = skew_join(binned, feature_scores, ["_context", "_bin"], "left").drop(
            "_context", "_bin"
        )
    route_keys = [role.key for role in ROLES]
    df = skew_join(
        df, _compute_route_surprisal(trips), route_keys, "left", census=trips
    )

    scores = {
        name: F.zeroifnull(name)
        for name in (
            *(feature.name for feature in _CONDITIONAL_FEATURES),
            _ROUTE_FEATURE,
        )
    }
    max_score = F.greatest(*scores.values())
    top_features = (F.when(score == max_score, name) for name, score in scores.items())
    return df.select(
        *trips.columns,
        sum(scores.values()).alias("anomaly_score"),
        F.coalesce(*top_features).alias("unusual_aspect"),
        max_score.alias("aspect_score"),
    )
