"""Jobs that recover failed zone feeds and repair the stored dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.plans.recovery import repair_dimension, resubmit_failed_runs
from lakewarden.plans.staging import stage_runs
from lakewarden.queries.dataset import Dataset
from lakewarden.taxi.zones import ATTRIBUTES, ZONE_DIMENSION


def failed_feed_resubmit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resubmit failed runs and return each row's outcome: quarantined or in a corrected run."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store("dimension", "headers", "changes")
    stage_runs(store, dataset["zone_staging"], RunContext("stage"))
    return resubmit_failed_runs(store, RunContext("resubmit"))


def dimension_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dimension's flags, intervals and hashes and return it with a ``repaired`` flag."""
    store = Dataset(spark, data_dir).new_store("dimension", "headers")
    repair_log_df = repair_dimension(store, RunContext("repair")).select(
        "zone_sk", "repaired_at"
    )
    return (
        store.dimension.read()
        .join(repair_log_df, "zone_sk", "left")
        .select(
            "zone_sk",
            ZONE_DIMENSION.key,
            *ATTRIBUTES,
            "hashdiff",
            "effective_from",
            "effective_to",
            "is_current",
            "version_number",
            "source_run_id",
            F.isnotnull("repaired_at").alias("repaired"),
        )
    )
