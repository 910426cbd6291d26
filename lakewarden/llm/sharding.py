"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hash starts with its prefix, and is split on the next bit only
while it exceeds the size limit. As the corpus grows, a document therefore moves to another shard
only if its shard has to split. The implementation uses only DataFrame expressions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import integer_divide, sum_or_zero
from lakewarden.llm.documents import columns_except, text_or_empty
from lakewarden.operators.ordering import with_running_total
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize, materialize_with_count

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 64
_ID_BYTES = 8
_BITS_PER_PASS = 8
# A directory entry takes about 100 bytes in a broadcast.
_MAX_BROADCAST_ENTRIES = 1_000_000


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size, with null as empty, plus 8 for the id) and ``shard``.

    A shard is named ``s`` followed by its prefix of the hash of id and text, and holds at most
    ``max_bytes``. Rows with the same id and text cannot be split by hash, so if they alone exceed
    the limit they go to overflow pages (``s0110-1`` and so on). A single document over the limit
    gets its own shard. Empty input returns no rows.
    """
    rows = docs.select(
        F.struct(columns_except(docs, "n_bytes", "shard")).alias("row"),
        F.xxhash64(id_column, text_column).alias("hash"),
        (F.octet_length(text_or_empty(text_column)).cast("long") + _ID_BYTES).alias(
            "n_bytes"
        ),
    )
    entries = materialize(rows.drop("row"))
    min_shards = entries.agg(sum_or_zero("n_bytes")).first()[0] // max_bytes + 1
    index_bits = min(_HASH_BITS, min_shards.bit_length() + 1)
    buckets = _split_buckets(entries, max_bytes, index_bits)

    bucketed = _look_up(rows, entries, buckets, index_bits)
    sharded = bucketed.withColumn("shard", F.concat(F.lit("s"), "prefix"))
    is_overflow = F.col("rows_per_page").isNotNull()
    if not buckets.filter(is_overflow).isEmpty():
        sharded = sharded.filter(~is_overflow).union(
            _assign_overflow_shards(sharded.filter(is_overflow))
        )
    return sharded.select("row.*", "n_bytes", "shard")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, **column_options
) -> DataFrame:
    """Write each shard as one Parquet file under ``path/shard=<name>`` and read them back.

    ``path`` must not already exist.
    """
    sharded = assign_shards(docs, max_bytes, **column_options)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_prefix(num_bits: Column | int, hash_column: str = "hash") -> Column:
    return F.left(F.lpad(F.bin(hash_column), _HASH_BITS, "0"), F.lit(num_bits))


def _split_buckets(entries: DataFrame, max_bytes: int, initial_bits: int) -> DataFrame:
    """Return the leaf buckets: ``prefix``, plus ``rows_per_page`` for those that overflow.

    Each pass computes bucket sizes at several consecutive depths. Only entries whose bucket is
    still too large at the maximum depth move on to the next pass.
    """
    aggregations = [
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        F.min("hash").alias("hash"),
        F.max("last_hash").alias("last_hash"),
    ]
    too_large = F.col("n_bytes") > max_bytes
    should_split = too_large & (F.col("hash") != F.col("last_hash"))
    rows_per_page = F.when(
        too_large & (F.col("n_bytes") > F.col("largest")),
        F.greatest(integer_divide(F.lit(max_bytes), F.col("largest")), F.lit(1)),
    )
    depth = F.length("prefix")

    pending = entries.withColumns(
        {"largest": F.col("n_bytes"), "last_hash": F.col("hash")}
    )
    leaf_dfs = []
    min_depth = 0
    max_depth = initial_bits
    while True:
        candidates = materialize(
            pending.groupBy(_hash_prefix(max_depth).alias("cell"))
            .agg(*aggregations)
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .groupBy(F.left("cell", "depth").alias("prefix"))
            .agg(*aggregations)
        )
        parents = candidates.filter(should_split).select(
            F.col("prefix").alias("parent")
        )
        leaf_candidates = candidates.filter(~should_split).join(
            parents, F.left("prefix", depth - 1) == F.col("parent"), "left"
        )
        leaf_dfs.append(
            leaf_candidates.filter(F.col("parent").isNotNull() | (depth == 0))
        )
        pending_parents = parents.filter(F.length("parent") == max_depth)
        if pending_parents.isEmpty():
            buckets = reduce(DataFrame.union, leaf_dfs)
            return materialize(
                buckets.select("prefix", rows_per_page.alias("rows_per_page"))
            )
        pending = pending.withColumn("parent", _hash_prefix(max_depth))
        pending = materialize(
            skew_join(pending, pending_parents, ["parent"], "left_semi")
        )
        min_depth = max_depth
        max_depth = min(_HASH_BITS, max_depth + _BITS_PER_PASS)


def _look_up(
    rows: DataFrame, entries: DataFrame, buckets: DataFrame, index_bits: int
) -> DataFrame:
    """Look up each row's bucket in a directory indexed by the first ``index_bits`` hash bits.

    A bucket with a shorter prefix spans several slots. Buckets with longer prefixes share a slot,
    so that a few very large documents do not repeatedly double the directory.
    """

    def prefix_to_slot(pad_bit: str) -> Column:
        return F.conv(F.rpad("prefix", index_bits, pad_bit), 2, 10).cast("long")

    pointers, pointer_count = materialize_with_count(
        buckets.select(
            F.explode(F.sequence(prefix_to_slot("0"), prefix_to_slot("1"))).alias(
                "slot"
            ),
            F.struct(*buckets.columns).alias("bucket"),
        )
    )
    directory = pointers.groupBy("slot").agg(F.collect_list("bucket").alias("buckets"))
    row_slot = F.shiftrightunsigned("hash", _HASH_BITS - index_bits)
    rows_with_slot = rows.withColumn("slot", row_slot)
    if pointer_count <= _MAX_BROADCAST_ENTRIES:
        joined = rows_with_slot.join(F.broadcast(directory), "slot")
    else:
        entries_with_slot = entries.withColumn("slot", row_slot)
        joined = skew_join(
            rows_with_slot, directory, ["slot"], census=entries_with_slot
        )
    matching_buckets = F.filter(
        "buckets",
        lambda bucket: bucket["prefix"] == _hash_prefix(F.length(bucket["prefix"])),
    )
    return joined.select("row", "n_bytes", F.inline(matching_buckets))


def _assign_overflow_shards(overflow_rows: DataFrame) -> DataFrame:
    rows_with_id = materialize(
        overflow_rows.withColumn("tick", F.monotonically_increasing_id())
    )
    numbered = with_running_total(rows_with_id, ["shard"], ["tick"], F.lit(1), "number")
    page = integer_divide(F.col("number") - 1, F.col("rows_per_page"))
    shard_name = F.concat_ws("-", "shard", F.nullif(page, F.lit(0)))
    return numbered.withColumn("shard", shard_name).select(overflow_rows.columns)
