"""Exact deduplication of a corpus that arrives in batches.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Each batch is
deduplicated into a snapshot. Its digests are then checked against the binary fuse filters of all
older snapshots, and only the candidate matches are compared byte by byte with the stored texts.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.llm.documents import (
    WHITESPACE_PATTERN,
    select_rows_by_key,
    row_key,
    text_or_empty,
)
from lakewarden.llm.snapshots import Snapshot
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash of the text in lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


def deduplicate_batches(
    batches: Mapping[str, DataFrame],
    snapshot_paths: Sequence[str] = (),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Write one or more batches, in order, as snapshots at their paths and flag duplicate rows.

    ``snapshot_paths`` lists existing snapshots, oldest first. Among duplicates, the row in the
    oldest snapshot is kept, and within a snapshot the one with the smallest id. Null and empty
    texts are treated as equal. If duplicates tie on id, including a null id, exactly one is kept.
    Different texts are never merged, even if their ``digest`` values collide.

    Returns one row per document: its id, ``keep_id``, ``group_size`` (across all snapshots),
    ``kept``, ``digest`` and ``row_key``.
    """
    spark = next(iter(batches.values())).sparkSession
    snapshots = [Snapshot(spark, path) for path in snapshot_paths]
    member_dfs, group_dfs = [], []
    for path, batch_df in batches.items():
        normalized_df = batch_df.select(
            F.col(id_column).alias("id"),
            row_key(batch_df).alias("row_key"),
            F.regexp_replace(text_or_empty(text_column), WHITESPACE_PATTERN, " ").alias(
                "text"
            ),
        ).withColumn("digest", digest(F.col("text")))
        snapshot = Snapshot.write(normalized_df, path)
        batch_id = F.lit(len(snapshots))
        member_dfs.append(
            snapshot.with_text_ids(normalized_df)
            .drop("text")
            .withColumn("batch", batch_id)
        )
        group_dfs.append(
            _resolve_duplicate_groups(snapshot, snapshots).withColumn("batch", batch_id)
        )
        snapshots.append(snapshot)
    result_df = _build_dedup_results(
        reduce(DataFrame.union, member_dfs), reduce(DataFrame.union, group_dfs)
    )
    return result_df.withColumnRenamed("id", id_column)


def _resolve_duplicate_groups(
    snapshot: Snapshot, older_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the oldest ``keeper``, cumulative ``copies`` and ``is_new`` for each ``text_id``."""
    current_df = snapshot.texts.select(
        snapshot.text_id().alias("text_id"), "keeper", "copies"
    )
    match_dfs = [*(older.find(snapshot) for older in older_snapshots), current_df]
    indexed_dfs = (
        df.withColumn("age", F.lit(index)) for index, df in enumerate(match_dfs)
    )
    return (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy("text_id")
        .agg(
            F.min_by("keeper", "age").alias("keeper"),
            F.sum("copies").alias("copies"),
            (F.count("*") == 1).alias("is_new"),
        )
    )


def _build_dedup_results(members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    # Materialized row ids distinguish rows that are identical in every column.
    members_df = materialize(
        members_df.withColumn("number", F.monotonically_increasing_id())
    )
    first_rows_df = members_df.groupBy(F.col("row_key").alias("key")).agg(
        F.min("number").alias("first")
    )
    # Each text has at most one row per batch here.
    group_size = F.max("copies").over(Window.partitionBy("key"))
    group_results_df = materialize(
        groups_df.withColumn("key", F.col("keeper.key"))
        .join(first_rows_df, "key", "left")
        .select(
            "batch",
            "text_id",
            F.col("keeper.id").alias("keep_id"),
            group_size.alias("group_size"),
            F.when(F.col("is_new"), F.col("first")).alias("kept_number"),
        )
    )
    return skew_join(members_df, group_results_df, ["batch", "text_id"]).select(
        "id",
        "keep_id",
        "group_size",
        F.col("number").eqNullSafe(F.col("kept_number")).alias("kept"),
        "digest",
        "row_key",
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    batches: int = 2,
) -> DataFrame:
    """Run ``deduplicate_batches`` on a whole corpus with numeric ids, keeping the smallest id.

    The corpus is split into ``batches`` ascending id ranges, so only one batch's texts are shuffled
    at a time. Snapshots are written to scratch storage. An empty corpus returns no rows.
    """
    spark = docs.sparkSession
    doc_id = F.col(id_column)
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = sorted(
        set(docs.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or [])
    )[:-1]
    batch_dfs, remaining_df = [], docs
    for upper_bound in upper_bounds:
        batch_dfs.append(remaining_df.filter(doc_id <= upper_bound))
        remaining_df = docs.filter((doc_id > upper_bound) | doc_id.isNull())

    def deduplicate() -> DataFrame:
        batches_by_path = {
            create_scratch_folder(spark, "snapshot"): df
            for df in (*batch_dfs, remaining_df)
        }
        return deduplicate_batches(
            batches_by_path, id_column=id_column, text_column=text_column
        )

    return materialize_result(spark, deduplicate)


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return select_rows_by_key(
        docs, find_exact_duplicates(docs, **options).filter("kept")
    )
