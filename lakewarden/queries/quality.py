"""Data quality queries for trips: rules, scorecards, profiling and model-based checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.models.anomalies import score_anomalies
from lakewarden.models.fares import (
    flag_suspect_fares,
    train_fare_model,
    filter_usable_fares,
)
from lakewarden.operators.quality import rules, scorecards
from lakewarden.operators.quality.profiling import (
    profile_columns,
    compute_quantiles_by_group,
)
from lakewarden.operators.quality.sampling import sample_failures
from lakewarden.plans import quality_gate
from lakewarden.queries.dataset import Dataset
from lakewarden.taxi import reports, trips
from lakewarden.taxi.trips import ENRICHED_COLUMNS, GOVERNED_RULES, RAW_COLUMNS

_FIRST_CHECKED_DELIVERY = date(2025, 2, 15)


def validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips that fail validation, with reasons, to the rejects table and return it."""
    dataset = Dataset(spark, data_dir)
    rejects_table = dataset.new_lake().validation_rejects
    rejects_table.replace(trips.rejects(dataset["trips"]), RunContext("validate"))
    return rejects_table.read()


def dq_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw trip with one flag per rule and a list of its failed rules."""
    raw_df = Dataset(spark, data_dir)["trips"]
    return rules.flag_rows(raw_df, trips.quality_rules(raw_df))


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine enriched trips that fail a rule and return them with flags and failed rules."""
    dataset = Dataset(spark, data_dir)
    run = RunContext("quality")
    lake = dataset.new_lake()
    enriched_df = dataset.enriched_trips(run)
    trip_rules = trips.quality_rules(enriched_df)
    quality_gate.quarantine(lake, enriched_df, trip_rules, run)
    flag_columns = (rule.name for rule in trip_rules)
    return lake.quarantine.read().select(
        *ENRICHED_COLUMNS, *flag_columns, "failed_rules"
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per rule and the quality gate result for the raw trips.

    The rules run before validation, which would otherwise filter out some of the failures.
    """
    raw_df = Dataset(spark, data_dir)["trips"]
    return scorecards.with_gate(
        scorecards.summarize(raw_df, trips.quality_rules(raw_df))
    )


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return each governed rule's owner, threshold and failure rate on the raw trips."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    raw_df = dataset["trips"]
    scorecard_df = scorecards.scorecard(
        scorecards.summarize(raw_df, _get_governed_rules(raw_df)), GOVERNED_RULES
    )
    quality_gate.log_scorecard(lake, scorecard_df, RunContext("scorecard"))
    return lake.quality_scorecard.read().select(*scorecards.SCORECARD_COLUMNS)


def _get_governed_rules(raw_df: DataFrame) -> list[rules.Rule]:
    governed_names = {governed_rule.rule_name for governed_rule in GOVERNED_RULES}
    return [rule for rule in trips.quality_rules(raw_df) if rule.name in governed_names]


def dq_by_domain_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the per-domain dashboard log, treating each delivery as one run."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    raw_df = dataset["trips"]
    summary_df = scorecards.summarize(
        raw_df, _get_governed_rules(raw_df), ["delivery_date"]
    )
    runs_df = summary_df.withColumn("run_id", F.col("delivery_date").cast("string"))
    scorecard_df = scorecards.scorecard(runs_df, GOVERNED_RULES)
    quality_gate.log_by_domain(lake, scorecard_df, RunContext("backfill"))
    return lake.quality_by_domain.read().drop("generated_at_utc")


def dq_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return governed rule threshold breaches per delivery, with the owner and required action.

    A scorecard shows ``FAIL`` for even one failing row; this lists only the actionable cases.
    """
    raw_df = Dataset(spark, data_dir)["trips"]
    summary_df = scorecards.summarize(
        raw_df, _get_governed_rules(raw_df), ["delivery_date"]
    )
    breaches_df = scorecards.scorecard(summary_df, GOVERNED_RULES).filter(
        scorecards.over_threshold()
    )
    return breaches_df.select("delivery_date", *scorecards.SCORECARD_COLUMNS).drop(
        "pass_fail"
    )


def dq_gate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass-rate gate result and top failing rule for each delivery's validated trips."""
    trips_df = trips.with_standard_times(Dataset(spark, data_dir)["trips"])
    is_valid = rules.passes_all_rules(trips_df, trips.validation_rules())
    summary_df = scorecards.summarize(
        trips_df, trips.quality_rules(trips_df), ["delivery_date"], is_valid
    )
    return scorecards.with_worst_rule(scorecards.with_gate(summary_df)).select(
        "delivery_date", "total_rows", "passed_rows", "pass_rate", "dq_ok", "worst_rule"
    )


def dq_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's failure rate per delivery to the prior week to spot source regressions."""
    raw_df = Dataset(spark, data_dir)["trips"]
    return scorecards.failure_trend(
        raw_df, trips.quality_rules(raw_df), "delivery_date"
    )


def dq_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user-defined rules to line items and count rows per combination of failed rules."""
    closed_if_returned = (F.col("l_returnflag") != "R") | (F.col("l_linestatus") == "F")
    lineitem_rules = [
        rules.not_null("part_not_null", "l_partkey"),
        rules.non_negative("price_non_negative", "l_extendedprice"),
        rules.in_range("quantity_range", "l_quantity", 1, 48),
        rules.ordered("tax_within_discount", "l_tax", "l_discount"),
        rules.Rule("returned_is_closed", closed_if_returned),
    ]
    return rules.count_failure_combinations(
        Dataset(spark, data_dir)["lineitem"], lineitem_rules
    )


def tier_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's row counts from the raw tier through to the curated tier."""
    dataset = Dataset(spark, data_dir)
    return reports.reconcile_tiers(dataset["trips"], dataset["zones"])


def borough_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue and mean duration of curated trips by month and borough pair."""
    return reports.aggregate_borough_flows(
        Dataset(spark, data_dir).curated_trips(RunContext("report"))
    )


def failed_rows_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic sample of 100 failing raw trips per rule and read it back.

    The sample is written as CSV for review by data stewards.
    """
    dataset = Dataset(spark, data_dir)
    sample_table = dataset.new_lake().review_sample
    raw_df = dataset["trips"]
    sample_table.replace(
        sample_failures(raw_df, trips.quality_rules(raw_df)), RunContext("sample")
    )
    return sample_table.read()


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and approximate distinct counts per raw column, by delivery and overall."""
    return profile_columns(Dataset(spark, data_dir)["trips"], by="delivery_date")


def trip_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare, distance and duration quantiles per pickup zone, for tuning range rules."""
    measures = {
        "fare_amount": F.col("fare_amount"),
        "trip_distance": F.col("trip_distance"),
        "trip_duration_min": trips.duration_min(),
    }
    validated_df = Dataset(spark, data_dir).validated_trips()
    return compute_quantiles_by_group(
        validated_df, "pulocationid", measures, {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def learned_fare_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspect fares delivered from mid-February on, using a model trained on earlier trips."""
    dataset = Dataset(spark, data_dir)
    usable_df = filter_usable_fares(dataset.validated_trips())
    model_table = dataset.new_table("json")
    in_scoring_period = F.col("delivery_date") >= _FIRST_CHECKED_DELIVERY
    model_table.replace(
        train_fare_model(usable_df.filter(~in_scoring_period)), RunContext("train")
    )
    scored_df = flag_suspect_fares(
        usable_df.filter(in_scoring_period), model_table.read()
    )
    return scored_df.select(*RAW_COLUMNS, "expected_fare", "is_suspect")


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that pass all rules, with an anomaly score and the most anomalous aspect."""
    trips_df = trips.with_standard_times(Dataset(spark, data_dir)["trips"])
    scored_df = score_anomalies(
        rules.filter_passing_rows(trips_df, trips.quality_rules(trips_df))
    )
    return scored_df.select(
        *RAW_COLUMNS, "anomaly_score", "unusual_aspect", "aspect_score"
    )
