"""Table definitions for a governed dimension."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.context import RunContext
from lakewarden.operators.dimension.spec import (
    CHECK_SCHEMA,
    HEADER_SCHEMA,
    DimensionSpec,
)
from lakewarden.operators.governance import RUN_SCHEMA
from lakewarden.sources.tables import StagedWrite, Table

# Staging is partitioned by the MD5 of the run ID, since the ID itself may be arbitrary text.
RUN_KEY = "run_key"


class DimensionStore:
    """A dimension table and its headers, ledgers and reports, each stored at ``<root>/<name>``.

    A new store needs no setup: the dimension and ledgers read as empty until first written. It can
    also be bootstrapped from existing plain Parquet directories at these paths. Keyword arguments
    override table locations, e.g. ``DimensionStore(spark, root, spec, quarantine="hdfs:///held")``.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: DimensionSpec, **locations: str
    ):
        def make_table(
            name: str, empty_schema: str | None = None, **options: str
        ) -> Table:
            path = locations.pop(name, f"{root.rstrip('/')}/{name}")
            return Table(spark, path, empty_schema=empty_schema, **options)

        self.spark = spark
        self.spec = spec

        self.dimension = make_table("dimension", spec.dimension_schema)
        self.headers = make_table("headers", HEADER_SCHEMA)
        self.changes = make_table("changes", spec.change_schema)
        self.runs = make_table("runs", RUN_SCHEMA)
        self.checks = make_table("checks", CHECK_SCHEMA)

        self.staging = make_table(
            "staging", f"{spec.staging_schema}, {RUN_KEY} string", partition_by=RUN_KEY
        )
        self.refused_files = make_table("refused_files")
        self.quarantine = make_table(
            "quarantine", f"{spec.staging_schema}, reason string"
        )
        self.repairs = make_table("repairs")

        self.run_outcomes = make_table("run_outcomes")
        self.merged_batches = make_table("merged_batches")
        self.request_outcomes = make_table("request_outcomes")
        self.integrity_findings = make_table("integrity_findings")
        self.compliance_report = make_table("compliance_report")

        if locations:
            raise ValueError(f"The store has no tables named {sorted(locations)}")

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def stage_dimension(self, versions_df: DataFrame, run: RunContext) -> StagedWrite:
        """Stage an overwrite of the dimension, sorted within each file for fast key lookups."""
        sorted_df = versions_df.sortWithinPartitions(self.spec.key, "effective_from")
        return self.dimension.stage_replace(sorted_df, run)
