"""A file stream source and micro-batch handlers for exactly-once table writes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewarden.context import RunContext
from lakewarden.operators.ordering import last_per_key
from lakewarden.sources.scratch import scratch_scope
from lakewarden.sources.tables import Table

BatchHandler = Callable[[DataFrame, RunContext], Any]


@dataclass(frozen=True)
class FileStreamSource:
    """An input folder of Parquet files and the checkpoint of the single query that reads it.

    By default the query processes all available files and stops. Pass a ``trigger`` such as
    ``{"processingTime": "5 minutes"}`` to keep it running.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})
    max_files_per_batch: int | None = None

    def read(self, schema: str) -> DataFrame:
        """Read the Parquet files in the folder and its subfolders as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        job_name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its run context to ``handler``.

        A replayed batch gets the same run ID and batch ID as the original attempt.
        """

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it is stable across restarts.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, RunContext(job_name, run_id=query_id, batch=batch_id))

        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**self.trigger)
            .start(checkpointLocation=self.checkpoint)
        )


def make_upsert_handler(table: Table, keys: Sequence[str]) -> BatchHandler:
    """Return an update-mode handler that upserts each micro-batch into ``table`` by ``keys``."""

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_new", F.lit(0)).unionByName(
            updates_df.withColumn("_new", F.lit(1))
        )
        return last_per_key(combined_df, keys, F.col("_new")).select(updates_df.columns)

    def upsert_batch(updates_df: DataFrame, run: RunContext) -> None:
        if table.holds(run):
            # A replayed batch must still be computed, or the query would lose its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.merge(updates_df, merge_updates, run)

    return upsert_batch
