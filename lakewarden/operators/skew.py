"""Joins for fact tables with skewed join keys.

Adaptive query execution detects skew by compressed partition size, so it misses hot keys whose rows
are similar and compress well. This module detects skew by counting rows per key instead.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.structures import all_of
from lakewarden.session import shuffle_partitions
from lakewarden.sources.files import literal_rows

# Keys with fewer rows than this are not worth salting.
_MIN_HOT_KEY_ROWS = 500


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the planner knows ``rows`` to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    where: Column | None = None,
    census: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that spreads hot keys across tasks.

    ``on`` lists the join keys, or maps fact keys to lookup keys; only the fact keys are returned.
    ``where`` is an additional join condition. A small lookup is broadcast. Otherwise hot keys,
    including the null key, are salted, and only their lookup rows are replicated. Key frequencies
    are computed from ``census``, which defaults to ``fact_df``. ``strategy`` is a join hint, such
    as ``shuffle_hash``, used when the lookup is not broadcast.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_lookup_key_{index}" for index, name in enumerate(keys)}
    lookup_df = lookup_df.withColumnsRenamed(
        {keys[name]: key_aliases[name] for name in keys}
    )
    conditions = [F.col(name) == F.col(key_aliases[name]) for name in keys]
    if where is not None:
        conditions.append(where)

    key_source_df = fact_df if census is None else census
    if is_broadcastable(lookup_df):
        strategy = "broadcast"
    elif hot_keys := _find_hot_keys(key_source_df, list(keys)):
        salts_df = F.broadcast(
            literal_rows(fact_df.sparkSession, hot_keys, "_hot long, _salts int")
        )
        num_salts = F.coalesce("_salts", F.lit(1))

        def with_salt(
            df: DataFrame, key_cols: Sequence[Column | str], salt: Column
        ) -> DataFrame:
            salt_counts_df = df.join(
                salts_df, F.xxhash64(*key_cols) == F.col("_hot"), "left"
            )
            return salt_counts_df.select("*", salt).drop("_hot", "_salts")

        # Cast to the fact key types so that equal keys hash the same regardless of type width.
        key_types = (field.dataType for field in fact_df.select(*keys).schema)
        cast_keys = [
            F.col(name).try_cast(dtype)
            for name, dtype in zip(key_aliases.values(), key_types)
        ]
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        lookup_df = with_salt(lookup_df, cast_keys, all_salts.alias("_lookup_salt"))
        # A retried task keeps its partition ID, so the salt is deterministic across retries.
        fact_df = with_salt(
            fact_df,
            list(keys),
            (F.spark_partition_id() % num_salts).alias("_fact_salt"),
        )
        conditions.append(F.col("_fact_salt") == F.col("_lookup_salt"))

    joined_df = fact_df.join(
        lookup_df.hint(strategy) if strategy else lookup_df, all_of(conditions), how
    )
    return joined_df.drop(*key_aliases.values(), "_fact_salt", "_lookup_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[dict[str, int]]:
    """Return the hash and salt count of each key larger than half an average shuffle partition.

    The threshold bounds the result at twice the number of shuffle partitions.
    """
    num_buckets = 2 * shuffle_partitions(df.sparkSession)
    counts_df = df.groupBy(F.xxhash64(*keys).alias("key")).count()
    share = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    shares_df = counts_df.filter(F.col("count") >= _MIN_HOT_KEY_ROWS).select(
        "key", share.alias("share")
    )
    hot_keys = shares_df.filter(F.col("share") * num_buckets > 1).collect()
    return [
        {"_hot": key, "_salts": math.ceil(share * num_buckets)}
        for key, share in hot_keys
    ]
