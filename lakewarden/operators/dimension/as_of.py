"""As-of (point-in-time) joins of facts to the dimension versions valid at their event times.

Overlaps are resolved on the dimension, which is the small side, by flattening its versions into
disjoint intervals. Each fact then matches at most one interval, so the facts only need a plain
left join and are never duplicated, sorted or grouped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import integer_divide
from lakewarden.operators.dimension.spec import DimensionSpec
from lakewarden.operators.dimension.temporal import has_nonempty_interval
from lakewarden.operators.joins import LookupRole
from lakewarden.operators.ordering import number_rows, with_running_total
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize, materialize_with_count

# Maximum number of intervals, or buckets of intervals, that a fact is compared with in one join.
HOT_KEY_INTERVALS = 64
# Keys with at most this many versions are collected into a single row and flattened there.
MAX_SHORT_HISTORY_VERSIONS = 128
_SLOTS_PER_CHUNK = 4_096


class Timeline:
    """A point-in-time index of the effective version of each dimension key.

    Overlaps are resolved by latest start, then by highest surrogate key. ``columns`` lists the
    dimension columns that can be joined to facts.
    """

    def __init__(
        self,
        dimension: DataFrame,
        spec: DimensionSpec,
        columns: Sequence[str],
        hot_key_intervals: int = HOT_KEY_INTERVALS,
        max_short_history: int = MAX_SHORT_HISTORY_VERSIONS,
    ):
        intervals = materialize(
            _flatten_intervals(dimension, spec, columns, max_short_history)
        )
        max_per_key = (
            intervals.groupBy("_key").count().agg(F.max("count")).first()[0] or 0
        )
        self._stretches = intervals.withColumn("_cell", F.lit(0))
        self._levels = []
        if max_per_key <= hot_key_intervals:
            return

        # Bucket intervals by rank (``_cell``), so buckets stay balanced even if versions are skewed
        # in time. If there are many buckets, group them again to form a shallow search tree.
        ranked = with_running_total(intervals, ["_key"], ["_from"], F.lit(1), "_cell")
        level = self._stretches = materialize(
            ranked.withColumn(
                "_cell", integer_divide(F.col("_cell") - 1, hot_key_intervals)
            )
        )
        while max_per_key > hot_key_intervals:
            level = materialize(
                level.filter(F.col("_cell") > 0)
                .groupBy("_key", F.col("_cell").alias("_child"))
                .agg(
                    F.min("_from").alias("_from"), F.max_by("_to", "_from").alias("_to")
                )
                .withColumn("_cell", integer_divide(F.col("_child"), hot_key_intervals))
            )
            self._levels.insert(0, level)
            max_per_key /= hot_key_intervals

    def attach(
        self,
        facts: DataFrame,
        role: LookupRole,
        columns: Mapping[str, str],
        census: DataFrame | None = None,
    ) -> DataFrame:
        """Left join each fact to the version effective for the role's key at the role's time.

        ``columns`` maps dimension columns to output names; they are null for unmatched facts.
        ``census`` is the same facts before any upstream joins, which avoids executing those joins
        just to detect hot keys.
        """
        event_time = F.col(role.time)
        in_interval = (F.col("_from") <= event_time) & (
            F.isnull("_to") | (F.col("_to") > event_time)
        )
        join_keys = {role.key: "_key", "_fact_cell": "_cell"}
        # Bucket 0 is not indexed: it is the default for facts that no other bucket covers.
        bucketed = facts.withColumn("_fact_cell", F.lit(0))
        hot_key_source = (
            bucketed if census is None else census.withColumn("_fact_cell", F.lit(0))
        )
        for level in self._levels:
            bucketed = skew_join(
                bucketed,
                level,
                join_keys,
                "left",
                where=in_interval,
                census=hot_key_source,
            )
            bucketed = bucketed.select(
                *facts.columns, F.zeroifnull("_child").alias("_fact_cell")
            )
            hot_key_source = bucketed
        dimension_cols = (
            F.col(f"_found_{name}").alias(alias) for name, alias in columns.items()
        )
        joined = skew_join(
            bucketed,
            self._stretches,
            join_keys,
            "left",
            where=in_interval,
            census=hot_key_source,
        )
        return joined.select(*facts.columns, *dimension_cols)


def _flatten_intervals(
    dimension: DataFrame,
    spec: DimensionSpec,
    columns: Sequence[str],
    max_short_history: int,
) -> DataFrame:
    """Return disjoint ``(_key, _from, _to)`` intervals with the effective version's columns."""
    versions = dimension.filter(has_nonempty_interval() & F.isnotnull(spec.key))
    version_counts = versions.groupBy(spec.key).count()
    long_keys, num_long_keys = materialize_with_count(
        version_counts.filter(F.col("count") > max_short_history).select(spec.key)
    )
    if not num_long_keys:
        return _flatten_short_histories(versions, spec, columns)
    short_histories = skew_join(versions, long_keys, [spec.key], "left_anti")
    long_histories = skew_join(versions, long_keys, [spec.key], "left_semi")
    return _flatten_short_histories(short_histories, spec, columns).union(
        _flatten_long_histories(long_histories, spec, columns)
    )


def _flatten_short_histories(
    versions: DataFrame, spec: DimensionSpec, columns: Sequence[str]
) -> DataFrame:
    """Flatten keys with few versions in one shuffle, collecting each history into an array."""
    attributes = F.struct(*(F.col(name).alias(f"_found_{name}") for name in columns))
    version = F.struct(
        F.col("effective_from").alias("from"),
        F.col("effective_to").alias("to"),
        F.col(spec.surrogate_key).alias("id"),
        attributes.alias("found"),
    )
    history, start = F.col("history"), F.col("_from")
    boundaries = F.sort_array(
        F.array_compact(F.array_union(history["from"], history["to"]))
    )

    def priority_if_valid(candidate: Column, index: Column) -> Column:
        is_valid = (candidate["from"] <= start) & (
            F.isnull(candidate["to"]) | (candidate["to"] > start)
        )
        return F.when(
            is_valid, F.struct(candidate["from"], candidate["id"], index.alias("place"))
        )

    effective_version = F.get(
        history, F.array_max(F.transform(history, priority_if_valid))["place"]
    )
    return (
        versions.groupBy(F.col(spec.key).alias("_key"))
        .agg(F.collect_list(version).alias("history"))
        .withColumn("edges", boundaries)
        .select("*", F.posexplode("edges").alias("edge", "_from"))
        .withColumns(
            {
                "_to": F.get("edges", F.col("edge") + 1),
                "found": effective_version["found"],
            }
        )
        .filter(F.isnotnull("found"))
        .select("_key", "_from", "_to", "found.*")
    )


def _flatten_long_histories(
    versions: DataFrame, spec: DimensionSpec, columns: Sequence[str]
) -> DataFrame:
    """Flatten keys with any number of versions, distributing each history across tasks.

    All start and end boundaries are numbered in order of key and time. *Slot* ``n`` is the interval
    from boundary ``n`` to the next. Each version covers the range of slots from its start to its
    end, and each slot is assigned to the covering version with the highest start number.
    """
    boundary = F.posexplode(F.array("effective_to", "effective_from")).alias(
        "is_start", "at"
    )
    boundaries = number_rows(
        versions.select(spec.key, spec.surrogate_key, boundary),
        [spec.key, F.asc_nulls_last("at"), "is_start", spec.surrogate_key],
        "edge",
    )
    slot_ranges = boundaries.groupBy(spec.surrogate_key).agg(
        F.min("edge").alias("start"), F.max("edge").alias("end")
    )
    slot_starts = boundaries.select(
        F.col("edge").alias("slot"), F.col("at").alias("_from")
    )
    slot_ends = boundaries.select(
        (F.col("edge") - 1).alias("slot"), F.col("at").alias("_to")
    )
    return (
        _expand_claims_to_slots(slot_ranges)
        .unionByName(slot_starts, allowMissingColumns=True)
        .unionByName(slot_ends, allowMissingColumns=True)
        .groupBy("slot")
        .agg(*(F.max(name).alias(name) for name in ("start", "_from", "_to")))
        .filter(F.isnotnull("_from") & ~F.col("_from").eqNullSafe(F.col("_to")))
        .join(
            boundaries.select(F.col("edge").alias("start"), spec.surrogate_key), "start"
        )
        .join(versions, spec.surrogate_key)
        .select(F.col(spec.key).alias("_key"), "_from", "_to", *columns)
        .withColumnsRenamed({name: f"_found_{name}" for name in columns})
    )


def _expand_claims_to_slots(slot_ranges: DataFrame) -> DataFrame:
    """Expand slot ranges into ``(slot, start)`` rows that include each slot's highest start.

    Exploding every range slot by slot is quadratic when many versions overlap. Instead, each range
    is split into aligned segments of 1, 2, 4, ... slots, as in a segment tree, and only the highest
    start per segment is exploded. A version with no overlaps covers one slot and yields one row.
    """
    span = F.col("end") - F.col("start")
    level = F.explode(F.sequence(F.lit(0), F.ceil(F.log2(span)))).alias("level")
    width = F.pow(2, "level").cast("long")
    first_segment = integer_divide(F.col("start") + width - 1, width)
    last_segment = integer_divide(F.col("end"), width) - 1
    segment = F.explode(F.array_distinct(F.array(first_segment, last_segment))).alias(
        "run"
    )
    max_start_per_segment = (
        slot_ranges.select("start", "end", level)
        .filter(first_segment <= last_segment)
        .select("start", width.alias("width"), segment)
        .groupBy("width", (F.col("run") * F.col("width")).alias("slot"))
        .agg(F.max("start").alias("start"))
    )

    def explode_slots(step: int) -> Column:
        last_slot = F.col("slot") + F.col("width") - 1
        return F.explode(F.sequence("slot", last_slot, F.lit(step))).alias("slot")

    # Split very long segments into chunks and repartition first, to spread the work across tasks.
    chunk_width = F.least("width", F.lit(_SLOTS_PER_CHUNK)).alias("width")
    chunks = max_start_per_segment.select(
        explode_slots(_SLOTS_PER_CHUNK), chunk_width, "start"
    )
    return chunks.repartition("slot").select(explode_slots(1), "start")
