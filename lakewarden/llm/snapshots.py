"""Immutable snapshots of a batch's distinct texts, used to find duplicates in later batches.

A snapshot directory contains ``texts`` (Parquet, bucketed by digest), ``filters`` (one binary fuse
filter per digest shard) and a single-row ``summary``, which is written last.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.documents import dedup_sort_key
from lakewarden.llm.fuse_filter import FuseFilter
from lakewarden.operators.skew import skew_join
from lakewarden.session import shuffle_partitions
from lakewarden.sources.files import one_row
from lakewarden.sources.filesystem import FileSystem
from lakewarden.sources.scratch import eager_shuffle_cleanup, materialize

# Approximate limit on the digests a task handles at once when building or probing a filter.
DIGESTS_PER_GROUP = 1_000_000

_FILTER_SCHEMA = "shard long, seed long, segment_length long, cells binary"


@dataclass(frozen=True)
class _BucketedTable:
    """A Parquet directory bucketed by digest. Spark supports bucketing only through its catalog."""

    spark: SparkSession
    folder: str
    count: int
    columns: str

    def add(self, rows: DataFrame) -> None:
        with self._named() as table_name, eager_shuffle_cleanup(self.spark):
            rows.write.insertInto(table_name)

    def read(self) -> DataFrame:
        with self._named() as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _named(self) -> Iterator[str]:
        """Yield a temporary table name. The table is external, so dropping it keeps the files."""
        table_name = f"snapshot_{uuid.uuid4().hex}"
        fs = FileSystem(self.spark, self.folder)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.columns}) USING parquet CLUSTERED BY (digest) "
            f"INTO {self.count} BUCKETS LOCATION {fs.absolute(self.folder)!r}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


class Snapshot:
    """The snapshot at ``path``. ``texts`` has ``digest``, ``text``, ``keeper`` and ``copies``."""

    def __init__(self, spark: SparkSession, path: str):
        self._summary = spark.read.parquet(f"{path}/summary").first()
        self._filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        table = _BucketedTable(
            spark, f"{path}/texts", self._summary.buckets, self._summary.columns
        )
        self.texts = table.read().filter(F.col("copies").isNotNull())

    @classmethod
    def write(cls, rows: DataFrame, path: str) -> "Snapshot":
        """Group ``(id, row_key, digest, text)`` rows by exact text and write them as a snapshot.

        Duplicates are first combined map-side, and the aggregation shuffle also forms the buckets.
        """
        spark = rows.sparkSession
        texts_path = f"{path}/texts"
        if FileSystem(spark, texts_path).exists(texts_path):
            raise FileExistsError(
                f"A snapshot is written only once, and {texts_path} exists"
            )
        num_buckets = shuffle_partitions(spark)
        aggregations = F.min(dedup_sort_key("id", "row_key")).alias("keeper"), F.count(
            "*"
        ).alias("copies")
        groups = rows.groupBy("digest").agg(
            F.collect_set("text").alias("text"), *aggregations
        )
        has_single_text = F.size("text") == 1
        text = F.when(has_single_text, F.col("text")[0])
        copies = F.when(has_single_text, F.col("copies"))
        texts = groups.withColumns({"text": text, "copies": copies})
        schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in texts.dtypes)
        table = _BucketedTable(spark, texts_path, num_buckets, schema_ddl)
        table.add(texts)

        # Digests with hash collisions were written as null placeholders; append one row per text.
        stored = table.read()
        num_digests, num_collision_free = stored.agg(
            F.count("*"), F.count("copies")
        ).first()
        if num_collision_free < num_digests:
            colliding_digests = stored.filter(F.isnull("copies")).select("digest")
            colliding_rows = skew_join(
                rows, materialize(colliding_digests), ["digest"], "left_semi"
            )
            colliding_texts = colliding_rows.groupBy("digest", "text").agg(
                *aggregations
            )
            table.add(colliding_texts.repartition(num_buckets, "digest"))

        num_shards = max(num_buckets, math.ceil(num_digests / DIGESTS_PER_GROUP))
        keys = stored.select(*_filter_key(num_shards))
        filters = keys.groupBy("shard").applyInArrow(_build_filter, _FILTER_SCHEMA)
        filters.write.parquet(f"{path}/filters")
        layout = {"buckets": num_buckets, "columns": schema_ddl, "shards": num_shards}
        summary = one_row(
            spark,
            **layout,
            digests=num_digests,
            collided=num_collision_free < num_digests,
        )
        summary.write.parquet(f"{path}/summary")
        return cls(spark, path)

    def text_id(self) -> Column:
        """Return the unique key of ``texts``: the digest, or the keeper key if digests collide."""
        return F.hex("keeper.key") if self._summary.collided else F.col("digest")

    def with_text_ids(self, rows: DataFrame) -> DataFrame:
        """Add each group's ``text_id`` to the rows that the snapshot was written from."""
        if not self._summary.collided:
            return rows.withColumn("text_id", self.text_id())
        text_ids = self.texts.select("digest", "text", self.text_id().alias("text_id"))
        return skew_join(rows, text_ids, ["digest", "text"])

    def screen(self, incoming: "Snapshot") -> DataFrame:
        """Return the incoming digests that pass the fuse filters, including any false positives.

        The filters grow with the snapshot, so they are not broadcast. Digests are shuffled to their
        shard instead, salted into several slices if the batch is much larger than the snapshot.
        """
        num_shards = self._summary.shards
        num_slices = max(
            1, math.ceil(incoming._summary.digests / num_shards / DIGESTS_PER_GROUP)
        )
        slice_id = F.pmod(F.crc32("digest"), num_slices).cast("int").alias("slice")
        digests = incoming.texts.select("digest", *_filter_key(num_shards), slice_id)
        all_slice_ids = F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
        filters = self._filters.withColumn("slice", all_slice_ids)
        cogrouped = digests.groupBy("shard", "slice").cogroup(
            filters.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest string")

    def find(self, incoming: "Snapshot") -> DataFrame:
        """Return each matching incoming ``text_id`` with this snapshot's ``keeper`` and ``copies``.

        Only filter positives are joined to the bucketed table and compared byte for byte. The
        stored texts are on the streamed side of the hash join and are neither shuffled nor sorted.
        """
        positives = materialize(self.screen(incoming)).hint("shuffle_hash")
        candidates = incoming.texts.join(positives, "digest", "left_semi").select(
            "digest",
            F.col("text").alias("suspect"),
            incoming.text_id().alias("text_id"),
        )
        # A plain equality would become a join key, causing Spark to shuffle both tables.
        is_exact_match = F.col("suspect").between(F.col("text"), F.col("text"))
        pairs = self.texts.join(positives, "digest", "left_semi").join(
            candidates, "digest"
        )
        return pairs.filter(is_exact_match).select("text_id", "keeper", "copies")


def _filter_key(num_shards: int) -> tuple[Column, Column]:
    key = F.xxhash64("digest")
    return key.alias("key"), F.pmod(key, num_shards).alias("shard")


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": keys["shard"][0].as_py(), **asdict(fuse_filter)}]
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows:
        return digests.select(["digest"]).slice(0, 0)
    fuse_filter = FuseFilter(
        **filters.select(["seed", "segment_length", "cells"]).to_pylist()[0]
    )
    return digests.select(["digest"]).filter(
        fuse_filter.may_contain(digests["key"].to_numpy())
    )
