"""Table definitions for the trip data lake."""

from typing import Any

from pyspark.sql import SparkSession

from lakewarden.sources.files import available_format
from lakewarden.sources.tables import Table
from lakewarden.taxi.trips import DAY


class Lake:
    """The tables that the lake jobs read and write.

    Each table is stored at ``<root>/<name>`` unless a keyword argument overrides its location, e.g.
    ``Lake(spark, root, curated="hdfs:///gold/trips")``. The master table uses ``master_format`` if
    that data source is available and falls back to Parquet otherwise. Reports and logs are written
    as one file per run. CSV exports grow with the data, so they are written as a single file only
    if ``single_file_exports`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        master_format: str = "parquet",
        single_file_exports: bool = False,
        **locations: str,
    ):
        def make_table(name: str, **options: Any) -> Table:
            return Table(
                spark, locations.pop(name, f"{root.rstrip('/')}/{name}"), **options
            )

        def make_report(name: str, file_format: str, **options: Any) -> Table:
            return make_table(
                name, file_format=file_format, single_file=True, **options
            )

        def make_export(name: str) -> Table:
            return make_table(name, file_format="csv", single_file=single_file_exports)

        self.spark = spark

        self.validated = make_table("validated", partition_by=DAY)
        self.validation_rejects = make_table("validation_rejects")
        self.curated = make_table("curated", partition_by=DAY)

        self.quarantine = make_table("quarantine")
        self.quality_report = make_report("quality_report", "json")
        self.quality_scorecard = make_report("quality_scorecard", "csv")
        self.quality_by_domain = make_report("quality_by_domain", "csv")
        self.review_sample = make_export("review_sample")

        self.master = make_table(
            "master", file_format=available_format(spark, master_format)
        )
        self.steward_queue = make_table("steward_queue")
        self.steward_queue_export = make_export("steward_queue_export")
        self.auto_merge_pairs = make_table("auto_merge_pairs")
        self.rejected_pairs = make_table("rejected_pairs")
        self.match_audit = make_report("match_audit", "json")
        self.match_scorecard = make_report("match_scorecard", "csv")
        self.crosswalk = make_table("crosswalk")
        self.resolved_master = make_table("resolved_master")
        self.resolved_ids = make_table("resolved_ids")

        self.orphans = make_table("orphans")
        self.orphans_export = make_export("orphans_export")
        self.repaired_orphans = make_table("repaired_orphans", partition_by="outcome")
        self.lifecycle = make_table("lifecycle")
        self.table_history = make_table("table_history")
        self.run_summary = make_table("run_summary")
        self.steward_log = make_report("steward_log", "csv")

        self.alerts = make_report(
            "alerts", "json", empty_schema="run_id string, alert string"
        )
        self.run_log = make_report("run_log", "json")

        if locations:
            raise ValueError(f"The lake has no tables named {sorted(locations)}")

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def paths_of(self, *names: str) -> dict[str, str]:
        """Return the paths of the given tables, keyed by ``<name>_path`` for use in reports."""
        return {f"{name}_path": self.tables()[name].path for name in names}
