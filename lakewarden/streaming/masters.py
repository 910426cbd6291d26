"""Streaming jobs that maintain master data. All state is held in the stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewarden.context import RunContext
from lakewarden.operators.joins import split_by_batch
from lakewarden.plans.dimension_apply import check_and_apply
from lakewarden.plans.dimension_store import DimensionStore
from lakewarden.sources.tables import Table
from lakewarden.streaming.inbox import FileStreamSource
from lakewarden.taxi import zones


def maintain_dimension(
    source: FileStreamSource, store: DimensionStore
) -> StreamingQuery:
    """Validate and apply staged runs as they arrive. A rejected run does not stop the stream.

    Each run must arrive atomically: as a single file, or as a folder moved into the source folder.
    """
    staged_df = source.read(store.spec.staging_schema)
    return source.start(
        staged_df, "maintain_dimension", partial(check_and_apply, store)
    )


def maintain_golden_zones(
    source: FileStreamSource, master_table: Table
) -> StreamingQuery:
    """Maintain one golden record per match key, counting its source records in ``source_rows``.

    Survivorship is applied to each batch together with the existing golden records for its keys,
    so arrival order does not matter. All other records pass through without a shuffle.
    """

    def merge_golden_records(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        matched_df, unmatched_df = split_by_batch(
            existing_df, incoming_df, ["match_key"]
        )
        golden_df = zones.select_golden_records(
            incoming_df.unionByName(matched_df.select(incoming_df.columns)),
            source_rows=F.sum("source_rows"),
            created_at_utc=F.min("created_at_utc"),
            updated_at_utc=F.max("updated_at_utc"),
        )
        return golden_df.unionByName(unmatched_df, allowMissingColumns=True)

    def upsert_batch(batch_df: DataFrame, run: RunContext) -> None:
        incoming_df = zones.add_master_timestamps(zones.with_match_keys(batch_df), run)
        master_table.merge(
            incoming_df.withColumn("source_rows", F.lit(1).cast("long")),
            merge_golden_records,
            run,
        )

    return source.start(
        source.read(zones.LOOKUP_SCHEMA), "maintain_golden_zones", upsert_batch
    )
