"""A table's commit log, with one fixed-size JSON line per completed write."""

import hashlib
import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakewarden.context import RunContext
from lakewarden.sources.files import no_rows
from lakewarden.sources.filesystem import FileSystem

_HISTORY_SCHEMA = (
    "number long, operation string, rows_written long, written_at timestamp_ntz, "
    "job_name string, run_id string, run_at timestamp_ntz"
)


@dataclass(frozen=True)
class WriteRecord:
    """Metadata for a completed write. ``is_mixed`` means older files have a different schema."""

    number: int
    operation: str
    rows_written: int
    written_at: str
    job_name: str
    run_id: str
    run_at: str
    schema_json: str
    is_mixed: bool


class TableHistory:
    """A table's commit log entries in ``_history`` and its idempotency markers in ``_done``."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._path = table_path
        self._files = FileSystem(spark, table_path)

    def entry(self, write_number: int) -> str:
        """Return the path of the log entry for a write."""
        return f"{self._path}/_history/{write_number:012}.json"

    def marker(self, run: RunContext) -> str:
        """Return the path of the marker folder that exists once the run's batch is committed."""
        idempotency_key = json.dumps([run.job_name, run.run_id, run.batch]).encode()
        return f"{self._path}/_done/{hashlib.sha256(idempotency_key).hexdigest()}"

    def latest(self) -> WriteRecord | None:
        """Return the latest write, or ``None`` if the log is empty.

        Entries are numbered without gaps, so an exponential search avoids listing the folder.
        """

        def is_missing(write_number: int) -> bool:
            return not self._files.exists(self.entry(write_number))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        count = bisect_left(range(upper_bound), True, key=is_missing)
        return (
            WriteRecord(**json.loads(self._files.read_text(self.entry(count - 1))))
            if count
            else None
        )

    def read(self) -> DataFrame:
        """Return the log as a DataFrame with one row per write."""
        if not self._files.exists(self.entry(0)):
            return no_rows(self._spark, _HISTORY_SCHEMA)
        return self._spark.read.json(
            f"{self._path}/_history/*.json", schema=_HISTORY_SCHEMA
        )
