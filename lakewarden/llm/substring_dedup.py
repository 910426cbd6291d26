"""Exact substring deduplication across a corpus, using a depth-limited suffix sort.

Suffixes are MSD radix-sorted on their first ``min_bytes`` bytes only; the groups still tied at that
depth are exactly the repeated windows. One row per suffix would be hundreds of times the corpus
size, so suffixes are shuffled in runs (see ``suffix_sort``). The passes are:

1. Bucket by the first digit, the suffix's anchor. Only its hash is shuffled, and singleton buckets
   are discarded. This leaves only the text near repeats.
2. Fetch the bytes of the remaining runs. Buckets that fit in a task are sorted to the full depth.
3. Deduplicate the runs of oversized buckets and repartition them by a longer digit, up to the whole
   window, so that no task receives every copy of a frequent passage.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakewarden.functions.numbers import integer_divide
from lakewarden.llm.documents import columns_except, content_hash, text_or_empty
from lakewarden.llm.suffix_sort import (
    anchor_bytes,
    split_into_runs,
    merge_ranges,
    find_repeated_ranges,
)
from lakewarden.operators.skew import skew_join
from lakewarden.session import shuffle_partitions
from lakewarden.sources.scratch import (
    eager_shuffle_cleanup,
    materialize,
    materialize_with_count,
    materialize_result,
)

_RANGES_SCHEMA = "array<struct<start: int, end: int>>"
_RUNS_SCHEMA = "array<struct<start: int, windows: int, offset: int, bucket: long>>"
_FAN_OUT = 8


def remove_repeated_passages(
    docs: DataFrame,
    *,
    text_column: str = "text",
    min_bytes: int = 400,
    bucket_runs: int = 2_048,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs elsewhere.

    All occurrences are removed, including overlapping ones in the same text; substrings never span
    documents. Adds ``removed``, the maximal byte ranges ``(start, end)``, and ``kept_bytes``, the
    remaining bytes. A range may split a character, so decode ``kept_bytes`` with
    ``make_valid_utf8``. Null text is treated as empty, ids are ignored, and duplicate rows count as
    repeats of each other. A task sorts buckets of up to ``bucket_runs`` runs; this setting does not
    affect the result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(columns_except(docs, "removed", "kept_bytes")).alias("row"),
        content_hash(text_or_empty(text_column)).alias("doc"),
    )
    text = text_or_empty(F.col("row")[text_column]).cast("binary")
    texts = rows.select("doc", text.alias("text"))
    with eager_shuffle_cleanup(spark):
        ranges = materialize_result(
            spark, lambda: _find_repeated_ranges(texts, min_bytes, bucket_runs)
        )

    result_schema = StructType.fromDDL(f"removed {_RANGES_SCHEMA}, kept_bytes binary")

    @F.arrow_udf(result_schema)
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        results = (
            _remove_ranges(value.as_py(), spans.as_py() or [])
            for value, spans in zip(texts, ranges)
        )
        return pa.array(results, to_arrow_type(result_schema))

    # Avoid sending texts without repeats to the Python worker.
    has_repeats = F.col("ranges").isNotNull()
    result = remove_ranges_udf(
        F.when(has_repeats, text).otherwise(F.lit(b"")), "ranges"
    )
    joined = skew_join(rows, ranges, ["doc"], "left").withColumn("result", result)
    kept_bytes = F.when(has_repeats, F.col("result.kept_bytes")).otherwise(text)
    return joined.select("row.*", "result.removed", kept_bytes.alias("kept_bytes"))


def _remove_ranges(text: bytes, ranges: list[dict]) -> tuple[list[tuple], bytes]:
    removed = merge_ranges([(span["start"], span["end"]) for span in ranges])
    bounds = [0, *(bound for span in removed for bound in span), len(text)]
    return removed, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


def _find_repeated_ranges(texts: DataFrame, depth: int, bucket_runs: int) -> DataFrame:
    """Return ``(doc, ranges)`` for each distinct text with repeats; the ranges may overlap."""
    run_index = _build_run_index(texts, depth)
    full_range = F.array(
        F.struct(F.lit(0).alias("start"), F.col("length").alias("end"))
    )
    initial_ranges = F.when(F.col("copies") > 1, full_range).otherwise(
        F.col("repeated")
    )
    range_dfs = [run_index.select("doc", F.inline(initial_ranges))]

    runs = _fetch_bytes(
        texts, _filter_shared_buckets(run_index.select("doc", F.inline("runs"))), depth
    )
    max_run_windows = depth - anchor_bytes(depth) + 1
    strides = [
        _FAN_OUT**power
        for power in range(math.ceil(math.log(max_run_windows, _FAN_OUT)))
    ]
    while True:
        runs, run_count = materialize_with_count(runs)
        fits_in_task = F.col("bucket_size") <= bucket_runs
        range_dfs.append(
            _sort_buckets(
                runs.where(fits_in_task), depth, math.ceil(run_count / bucket_runs)
            )
        )
        if runs.where(~fits_in_task).isEmpty():
            break
        distinct_runs, duplicate_ranges = _deduplicate_runs(runs.where(~fits_in_task))
        range_dfs.append(duplicate_ranges)
        if not strides:
            break
        runs = _filter_shared_buckets(
            _rebucket_runs(distinct_runs, depth, strides.pop())
        )

    ranges = F.collect_list(F.struct("start", "end")).alias("ranges")
    return reduce(DataFrame.union, range_dfs).groupBy("doc").agg(ranges)


def _build_run_index(texts: DataFrame, depth: int) -> DataFrame:
    """Index the ``runs`` of each distinct text of at least ``depth`` bytes, omitting content."""
    index_schema = StructType.fromDDL(f"runs {_RUNS_SCHEMA}, repeated {_RANGES_SCHEMA}")

    @F.arrow_udf(index_schema)
    def index_runs_udf(texts: pa.Array) -> pa.Array:
        arrow_type = to_arrow_type(index_schema)
        return pa.array(
            (split_into_runs(text.as_py(), depth) for text in texts),
            arrow_type,
            size=len(texts),
        )

    return materialize(
        texts.where(F.length("text") >= depth)
        .select(
            "doc",
            F.length("text").alias("length"),
            index_runs_udf("text").alias("index"),
        )
        .groupBy("doc", "length")
        .agg(F.count("*").alias("copies"), F.first("index").alias("index"))
        .select("doc", "length", "copies", "index.*")
    )


def _filter_shared_buckets(runs: DataFrame) -> DataFrame:
    bucket_sizes = runs.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return skew_join(
        runs, materialize(bucket_sizes.where(F.col("bucket_size") > 1)), ["bucket"]
    )


def _fetch_bytes(texts: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    run_struct = F.struct(runs.drop("doc").columns)
    runs_by_doc = materialize(
        runs.groupBy("doc").agg(F.collect_list(run_struct).alias("runs"))
    )

    def with_content(run: Column) -> Column:
        content = F.substring("text", run["start"] + 1, run["windows"] + depth - 1)
        return run.withField("content", content)

    joined = texts.dropDuplicates(["doc"]).join(runs_by_doc, "doc")
    return joined.select("doc", F.inline(F.transform("runs", with_content)))


def _sort_buckets(runs: DataFrame, depth: int, min_groups: int) -> DataFrame:
    def sort_group(table: pa.Table) -> pa.Table:
        matches = list(find_repeated_ranges(table, depth))
        row_indices, starts, ends = (
            pa.array([match[i] for match in matches], pa.int32()) for i in range(3)
        )
        locations = table.select(["doc", "start"]).take(row_indices)
        return locations.append_column("first", starts).append_column("after", ends)

    group_id = F.pmod("bucket", max(min_groups, shuffle_partitions(runs.sparkSession)))
    grouped = runs.withColumn("group", group_id).groupBy("group")
    return grouped.applyInArrow(
        sort_group, "doc binary, start int, first int, after int"
    ).select("doc", F.col("start") + F.col("first"), F.col("start") + F.col("after"))


def _deduplicate_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one run per distinct content, and the ranges of all runs with duplicated content."""
    first_location = F.min(F.struct("doc", "start", "windows", "offset")).alias("place")
    distinct_runs = materialize(
        runs.groupBy("content").agg(first_location, F.count("*").alias("copies"))
    )
    join_key = content_hash("content").alias("key")
    duplicate_ranges = skew_join(
        runs.select(
            "doc",
            "start",
            (F.col("start") + F.length("content")).alias("end"),
            join_key,
        ),
        distinct_runs.where(F.col("copies") > 1).select(join_key),
        ["key"],
        "left_semi",
    )
    return distinct_runs.select("place.*", "content"), duplicate_ranges.drop("key")


def _rebucket_runs(runs: DataFrame, depth: int, stride: int) -> DataFrame:
    """Split runs where the anchor offset crosses a multiple of ``stride``, and rebucket them.

    Windows whose offsets fall in the same band have all but ``stride - 1`` of their bytes at the
    same positions relative to the anchor. Those bytes form the new radix digit, so identical
    windows stay in the same bucket.
    """
    offset, band = F.col("offset"), F.col("band")
    last_offset = offset - F.col("windows") + 1
    bands = F.sequence(
        integer_divide(last_offset, stride), integer_divide(offset, stride)
    ).cast("array<int>")
    max_offset = F.least(offset, band * stride + stride - 1)
    num_windows = max_offset - F.greatest(last_offset, band * stride) + 1
    digit = F.substring("content", offset - band * stride + 1, depth - stride + 1)
    return runs.withColumn("band", F.explode(bands)).select(
        "doc",
        (F.col("start") + offset - max_offset).alias("start"),
        num_windows.alias("windows"),
        max_offset.alias("offset"),
        F.xxhash64(band, digit).alias("bucket"),
        F.substring("content", offset - max_offset + 1, num_windows + depth - 1).alias(
            "content"
        ),
    )
