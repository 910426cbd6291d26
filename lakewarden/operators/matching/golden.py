"""Exact-match deduplication: match keys and survivorship."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.structures import nulls_last_sort_key
from lakewarden.operators.ordering import first_per_key
from lakewarden.sources.scratch import materialize


def match_key(block: Column | str, name: Column | str) -> Column:
    """Concatenate the normalised block and name with ``::``, skipping nulls."""
    return F.concat_ws("::", block, name)


def select_survivors(
    records: DataFrame, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per ``match_key``, sorted by ``order_by`` ascending with nulls last."""
    return first_per_key(
        records, ["match_key"], nulls_last_sort_key(*order_by), **aggregates
    )


def crosswalk(records: DataFrame, id_col: str) -> DataFrame:
    """Map every non-null id to its surviving id, as ``(id, golden_id)``.

    An id that is the minimum for any of its match keys survives, so every golden id maps to
    itself. Any other id maps to the minimum survivor across its match keys.
    """
    members = records.select("match_key", F.col(id_col).alias("id")).filter(
        F.isnotnull("id")
    )
    min_ids = materialize(members.groupBy("match_key").agg(F.min("id").alias("least")))
    is_survivor = F.bool_or(F.col("least") == F.col("id"))
    golden_id = (
        F.when(is_survivor, F.col("id")).otherwise(F.min("least")).alias("golden_id")
    )
    return materialize(members.join(min_ids, "match_key").groupBy("id").agg(golden_id))


def with_member_counts(mapping: DataFrame) -> DataFrame:
    """Add ``is_survivor`` and ``member_count`` to a materialized ``(id, golden_id)`` mapping."""
    member_counts = materialize(
        mapping.groupBy("golden_id").agg(F.count("*").alias("member_count"))
    )
    is_survivor = (F.col("id") == F.col("golden_id")).alias("is_survivor")
    return mapping.join(member_counts, "golden_id").select(
        "id", "golden_id", is_survivor, "member_count"
    )
