"""Replay a stored table as a sequence of file deliveries, without modifying its rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewarden.sources.feeds import runs_of
from lakewarden.sources.files import PARQUET_CODEC
from lakewarden.sources.filesystem import FileSystem
from lakewarden.sources.scratch import materialize, create_scratch_folder
from lakewarden.streaming.inbox import FileStreamSource

_NUM_DELIVERIES = 3


class Replay:
    """A DataFrame written to scratch Parquet ``folders``, partitioned by its ``delivery`` column."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._root = create_scratch_folder(self._spark, "replay")
        self._files = FileSystem(self._spark, self._root)

        pending_dir = f"{self._root}/waiting"
        df.write.parquet(pending_dir, partitionBy="delivery", compression=PARQUET_CODEC)
        partitions = [
            name
            for name in self._files.names_in(pending_dir)
            if name.startswith("delivery=")
        ]
        self.folders = [f"{pending_dir}/{name}" for name in partitions or ["empty"]]
        if not partitions:
            df.drop("delivery").write.parquet(self.folders[0])

    @classmethod
    def by_delivery_date(cls, trips_df: DataFrame) -> "Replay":
        """Split trips into deliveries by consecutive ``delivery_date`` ranges."""
        return cls(
            trips_df.withColumn(
                "delivery", _range_bucket(trips_df, F.unix_date("delivery_date"))
            )
        )

    @classmethod
    def by_run(cls, staged_df: DataFrame) -> "Replay":
        """Split staged rows into deliveries of complete runs, ordered by ``run_at``."""
        runs_df = materialize(runs_of(staged_df))
        bucket = _range_bucket(runs_df, F.unix_date(F.col("run_at").cast("date")))
        deliveries_df = runs_df.select("run_id", bucket.alias("delivery"))
        return cls(
            staged_df.join(deliveries_df, "run_id").select(
                *staged_df.columns, "delivery"
            )
        )

    @classmethod
    def in_any_order(cls, df: DataFrame) -> "Replay":
        """Split rows into deliveries by a hash of all columns."""
        return cls(df.withColumn("delivery", _range_bucket(df, F.hash(*df.columns))))

    def stream(self, start_query: Callable[[FileStreamSource], StreamingQuery]) -> None:
        """Move each delivery into the source folder in turn and run the query to completion.

        The query stops between deliveries, so each later one restarts it from the checkpoint.
        """
        source = FileStreamSource(
            self._spark, f"{self._root}/inbox", f"{self._root}/checkpoint"
        )
        for index, folder in enumerate(self.folders):
            self._files.move(folder, f"{source.folder}/delivery-{index}")
            start_query(source).awaitTermination()


def _range_bucket(df: DataFrame, sort_key: Column) -> Column:
    """Return each row's bucket index, splitting ``sort_key`` at its approximate quantiles."""
    quantiles = [i / _NUM_DELIVERIES for i in range(1, _NUM_DELIVERIES)]
    bounds = df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    return sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))
