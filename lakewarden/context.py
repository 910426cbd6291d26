"""Run metadata: the id, timestamp and actor of a job run."""

import uuid
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.times import timestamp_literal


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Values that are fixed once per run, so that a retried task writes the same rows.

    ``job_name``, ``run_id`` and ``batch`` also form the idempotency key for table writes. Rerunning
    a job with the same key skips writes that are already committed.
    """

    job_name: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    run_at: datetime = field(default_factory=utc_now)
    actor: str | None = None
    trigger: str = "manual"
    data_owner: str = "analytics-team"
    batch: int = 0

    @property
    def time(self) -> Column:
        """The run timestamp as a literal column."""
        return timestamp_literal(self.run_at)

    def acting_user(self, spark: SparkSession) -> str:
        """Return the user to record in audit logs: ``actor`` if set, otherwise the Spark user."""
        return self.actor or spark.sparkContext.sparkUser()

    def step(self, name: str) -> "RunContext":
        """Return a copy of this context with the step name appended to ``job_name``."""
        return replace(self, job_name=f"{self.job_name}.{name}")

    def stamp(self, time_column: str) -> dict[str, Column]:
        """Return the lineage columns that trace an output row back to this run."""
        return {
            "run_id": F.lit(self.run_id),
            "job_name": F.lit(self.job_name),
            time_column: self.time,
        }
