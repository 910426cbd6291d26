"""Run data quality checks on staged master feed runs and decide which can be applied."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.errors import FeedRejectedError
from lakewarden.functions.numbers import sum_or_zero
from lakewarden.functions.structures import all_of, json_object
from lakewarden.operators.dimension.spec import DimensionSpec

ACCEPTED = "ACCEPTED"
FAILED = "FAILED"
REPLAY = "REPLAY"
STALE = "STALE"

STALE_MESSAGE = "STALE_RUN: the run is older than a current version of the dimension"
_ASSERTION_MESSAGE = "DQ_ASSERTION_FAILED: %d rules failed for run_id=%s"


def check_runs(
    staged: DataFrame, spec: DimensionSpec, runs: DataFrame | None = None
) -> DataFrame:
    """Return ``run_at``, ``staged_rows``, ``failed_rules`` and a ``checks`` array for each run.

    Business keys must be non-null and unique within a run, and attributes must be non-null. One
    aggregation computes all three checks for all runs. Runs listed in ``runs`` are checked even
    if they have no staged rows.
    """
    is_complete = all_of(F.isnotnull(name) for name in spec.attributes)
    key_stats = staged.groupBy("run_id", spec.key).agg(
        F.count("*").alias("rows"),
        F.count_if(~is_complete).alias("incomplete_rows"),
        F.max("ingested_at").alias("run_at"),
    )
    if runs is not None:
        key_stats = key_stats.unionByName(
            runs.select("run_id", "run_at"), allowMissingColumns=True
        )

    def build_check(name: str, violation_count: Column) -> Column:
        min_failing_key = F.min(F.when(violation_count > 0, F.col(spec.key)))
        return F.struct(
            F.lit(f"{spec.entity}_{name}").alias("rule_name"),
            (sum_or_zero(violation_count) == 0).alias("passed"),
            sum_or_zero(violation_count).alias("fail_count"),
            json_object(**{f"sample_{spec.key}": min_failing_key}).alias("sample"),
        )

    checks = F.array(
        build_check("BK_NOT_NULL", F.when(F.isnull(spec.key), F.col("rows"))),
        build_check("BK_UNIQUE_IN_RUN", (F.col("rows") > 1).cast("long")),
        build_check("ATTRS_NOT_NULL", F.col("incomplete_rows")),
    )
    failed_rules = F.size(F.filter("checks", lambda result: ~result["passed"])).cast(
        "long"
    )
    return (
        key_stats.groupBy("run_id")
        .agg(
            F.max("run_at").alias("run_at"),
            sum_or_zero("rows").alias("staged_rows"),
            checks.alias("checks"),
        )
        .withColumn("failed_rules", failed_rules)
    )


def explode_check_results(checked_runs: DataFrame) -> DataFrame:
    """Return ``rule_name``, ``passed``, ``fail_count`` and ``sample`` for each run and check."""
    return checked_runs.select("run_id", F.inline("checks"))


def assert_checks_passed(checked_runs: DataFrame) -> None:
    """Raise ``FeedRejectedError`` for the earliest run that failed a check, if any."""
    failed_run = (
        checked_runs.filter(F.col("failed_rules") > 0)
        .orderBy("run_at", "run_id")
        .first()
    )
    if failed_run:
        raise FeedRejectedError(
            _ASSERTION_MESSAGE % (failed_run.failed_rules, failed_run.run_id)
        )


def is_stale(dimension: DataFrame) -> Column:
    """Return a predicate for runs that predate any current version of the dimension.

    Applying such a run could expire a version before its ``effective_from``.
    """
    return (
        F.col("run_at")
        < dimension.filter("is_current").agg(F.max("effective_from")).scalar()
    )


def decide_run_admission(
    checked_runs: DataFrame,
    dimension: DataFrame,
    headers: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """Add each run's ``verdict`` and ``error_message``, plus ``apply_order`` for accepted runs.

    A run is rejected if it fails a check, has already been applied, or is stale.
    """
    registered_runs = spec.own_headers(headers).select(
        "run_id", F.lit(True).alias("_registered")
    )
    has_failures = F.col("failed_rules") > 0
    verdict = (
        F.when(has_failures, FAILED)
        .when(F.col("_registered"), REPLAY)
        .when(is_stale(dimension), STALE)
        .otherwise(ACCEPTED)
    )
    message = F.when(
        has_failures, F.format_string(_ASSERTION_MESSAGE, "failed_rules", "run_id")
    )
    # Window partitions stay small: they hold one row per run, regardless of run size.
    run_order = F.row_number().over(
        Window.partitionBy("verdict").orderBy("run_at", "run_id")
    )
    return (
        checked_runs.join(registered_runs, "run_id", "left")
        .withColumns({"verdict": verdict, "error_message": message})
        .withColumn(
            "apply_order", F.when(F.col("verdict") == ACCEPTED, run_order.cast("long"))
        )
        .drop("_registered")
    )
