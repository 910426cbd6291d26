"""Row numbering, ranking and running totals that avoid single-task processing of large groups."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.structures import all_of
from lakewarden.operators.skew import skew_join
from lakewarden.sources.files import literal_rows
from lakewarden.sources.scratch import materialize

# Groups with more rows than this are treated as skewed and split across tasks.
HOT_GROUP_ROWS = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], sort_key: Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest ``sort_key`` per key, plus any per-key ``aggregates``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _pick_per_key(df, keys, lambda row: F.min_by(row, sort_key), aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], sort_key: Column, **aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the largest ``sort_key``."""
    return _pick_per_key(df, keys, lambda row: F.max_by(row, sort_key), aggregates)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    agg_df = df.groupBy(*keys).agg(
        select_row(F.struct(*value_cols)).alias("_row"), *agg_exprs
    )
    return agg_df.select(*keys, "_row.*", *aggregates)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: Column | int = 0,
) -> DataFrame:
    """Assign consecutive row numbers in the given order, starting at ``after + 1``.

    Each range partition is numbered independently and offset by the row count of the preceding
    partitions. The sorted rows are materialized so the numbers stay stable across actions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    offsets, preceding_rows = [], 0
    partition_stats_df = sorted_df.groupBy("_range").agg(F.count("*"), F.min("_tick"))
    for partition_id, row_count, min_id in sorted(partition_stats_df.collect()):
        offsets.append({"_range": partition_id, "_shift": preceding_rows + 1 - min_id})
        preceding_rows += row_count
    offsets_df = literal_rows(df.sparkSession, offsets, "_range int, _shift long")
    row_number = F.col("_tick") + F.col("_shift") + after
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def max_id_subquery(df: DataFrame, id_col: str) -> Column:
    """Return the maximum ID, or 0, as a scalar subquery for continuing a persisted sequence."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()


def rank_descending(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank by ``score_col``, which must be non-null. Ties share a rank."""
    # The hash tiebreaker lets range partitioning split a very common score across partitions.
    numbered_df = number_rows(
        df, [F.desc(score_col), F.xxhash64(*df.columns)], rank_col
    )
    ranks_df = materialize(
        numbered_df.groupBy(score_col).agg(F.min(rank_col).alias(rank_col))
    )
    return skew_join(numbered_df.drop(rank_col), ranks_df, [score_col]).select(
        *df.columns, rank_col
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per key. ``order_by`` must be unique within a key.

    Uses a plain window if there are no hot keys. Otherwise the rows are range-partitioned, and a
    key that spans partitions carries its subtotal forward from one partition to the next.
    """

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if df.groupBy(*keys).count().filter(F.col("count") > hot_group_rows).isEmpty():
        return df.withColumn(output_col, cumulative_sum(*keys))

    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can have preceding rows, so there is at most one row per partition.
    carryover_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            F.struct(*keys, "_range").alias("_into"),
            F.sum("_subtotal").over(preceding).alias("_carry"),
        )
        .filter(F.col("_carry").isNotNull())
    )
    join_cond = all_of(
        F.col(key).eqNullSafe(F.col("_into")[key]) for key in (*keys, "_range")
    )
    running_total = cumulative_sum(*keys, "_range") + F.coalesce("_carry", F.lit(0))
    return partitioned_df.join(F.broadcast(carryover_df), join_cond, "left").select(
        *df.columns, running_total.alias(output_col)
    )
