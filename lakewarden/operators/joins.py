"""Fact-to-lookup joins and many-to-many joins with skewed keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.numbers import sum_or_zero
from lakewarden.functions.structures import all_of
from lakewarden.operators.skew import skew_join
from lakewarden.session import shuffle_partitions
from lakewarden.sources.scratch import materialize, materialize_with_count

_MAX_BROADCAST_HASHES = 2_000_000
_TILES_PER_TASK = 8


@dataclass(frozen=True)
class LookupRole:
    """A foreign key from a fact to a role-playing lookup, such as a trip's pickup zone."""

    name: str
    prefix: str
    key: str
    time: str | None = None

    def column(self, suffix: str) -> str:
        """Return the output name of a lookup column for this role."""
        return f"{self.prefix}_{suffix}"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    roles: Sequence[LookupRole],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left-join the lookup once per role; ``columns`` maps lookup columns to output suffixes.

    Facts with a null or unmatched key are kept, and duplicate lookup keys fan out fact rows. Pass
    a stored or materialized lookup so that its size is known: if it is too large to broadcast, hot
    keys and null keys are spread over several tasks.
    """
    joined = facts
    for role in roles:
        role_lookup = lookup.select(
            F.col(key).alias("_key"),
            *(
                F.col(name).alias(role.column(suffix))
                for name, suffix in columns.items()
            ),
        )
        joined = skew_join(
            joined, role_lookup, {role.key: "_key"}, "left", census=facts
        )
    return joined


def suffix_columns(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    """Append ``_<suffix>`` to all column names not in ``exclude``, for one side of a self-join."""
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def split_by_batch(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those that may match the batch on ``on`` and those that cannot.

    The batch's key hashes are broadcast so that few stored rows need to be shuffled later. For a
    large batch, they are first intersected with the stored hashes. If the intersection is still
    too large to broadcast, all stored rows are treated as candidate matches.
    """
    key_hash = F.xxhash64(*on)
    hashes = batch.select(key_hash.alias("_hash"))
    if batch.count() > _MAX_BROADCAST_HASHES:
        hashes, shared_count = materialize_with_count(
            _shared_hashes(stored, batch, key_hash)
        )
        if shared_count > _MAX_BROADCAST_HASHES:
            return stored, stored.filter(F.lit(False))
    hashes = F.broadcast(hashes)
    same_hash = key_hash == F.col("_hash")
    return stored.join(hashes, same_hash, "left_semi"), stored.join(
        hashes, same_hash, "left_anti"
    )


def _shared_hashes(stored: DataFrame, batch: DataFrame, key_hash: Column) -> DataFrame:
    stored_hashes, batch_hashes = (
        df.select(key_hash.alias("_hash")).distinct() for df in (stored, batch)
    )
    return stored_hashes.join(batch_hashes, "_hash")


def null_safe_anti_join(
    batch: DataFrame,
    stored: DataFrame,
    on: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Return the batch rows that match no stored row on ``on``, using null-safe equality.

    Candidate matches are materialized first, which avoids shuffling the batch when there are few.
    Pass ``census`` to find them from a DataFrame that has the batch's keys and is cheaper to read.
    """
    candidates, _ = split_by_batch(
        stored.select(*on), batch if census is None else census, on
    )
    keys_match = all_of(F.col(name).eqNullSafe(F.col(f"{name}_stored")) for name in on)
    return batch.join(
        suffix_columns(materialize(candidates), "stored"), keys_match, "left_anti"
    )


def estimate_task_count(
    spark: SparkSession, total_cost: float, cost_per_task: float
) -> int:
    """Estimate the task count for a stage that is far more expensive than its input size suggests."""
    max_tasks = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return min(max(1, math.ceil(total_cost / cost_per_task)), max_tasks)


def count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and their product, ``pairs``, for each join key."""
    keys = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    counts = keys.groupBy(*on).agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    return counts.withColumn(
        "pairs", F.col("left_rows").cast("double") * F.col("right_rows")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 2_048
) -> DataFrame:
    """Run an inner equi-join, splitting hot keys into tiles that run as separate tasks.

    A key with thousands of rows on both sides is small in bytes but expensive to join, so adaptive
    query execution, which detects skew by size, would leave it in one task. Instead, each side of
    a hot key is salted into slices of about ``tile_rows`` rows, and each left/right pair of slices
    forms one tile. Use smaller tiles when the downstream cost per joined row is high. Both inputs
    are read twice and must share no columns other than ``on``.
    """
    observation = Observation()
    cost = F.col("pairs") + (F.col("left_rows") + F.col("right_rows")) * tile_rows
    hot_keys, hot_key_count = materialize_with_count(
        count_rows_per_key(left, right, on)
        .observe(observation, sum_or_zero(cost).alias("work"))
        .filter(F.greatest("left_rows", "right_rows") > tile_rows)
    )
    num_tasks = estimate_task_count(
        left.sparkSession, observation.get["work"], _TILES_PER_TASK * tile_rows**2
    )
    if not hot_key_count:
        return left.repartition(num_tasks, *on).join(
            right.repartition(num_tasks, *on), list(on)
        )

    def slice_count(side: str) -> Column:
        return F.greatest(F.ceil(F.col(f"{side}_rows") / tile_rows), F.lit(1))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = df.join(hot_keys, list(on), "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), slice_count(side)).alias(f"_{side}_slice"),
            F.explode(F.sequence(F.lit(0), slice_count(other_side) - 1)).alias(
                f"_{other_side}_slice"
            ),
        )
        return replicated.repartition(num_tasks, *tile_keys)

    tile_keys = [*on, "_left_slice", "_right_slice"]
    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("_left_slice", "_right_slice")
