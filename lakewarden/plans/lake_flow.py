"""End-to-end lake pipeline: raw trips and a zone lookup to audited tables, in one application."""

import json
import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext, utc_now
from lakewarden.operators.governance import MAX_AGE_DAYS, check_freshness
from lakewarden.operators.matching.scoring import MatchPolicy
from lakewarden.operators.quality.scorecards import MIN_PASS_RATE
from lakewarden.plans.ingest import load_lookup, validate_trips
from lakewarden.plans.lake import Lake
from lakewarden.plans.matching import match_zones
from lakewarden.plans.orphan_audit import audit_orphans
from lakewarden.plans.quality_gate import (
    earlier_split,
    report_quality,
    split_by_quality,
)
from lakewarden.sources.files import one_row
from lakewarden.sources.scratch import scratch_scope
from lakewarden.sources.tables import StagedWrite, publish
from lakewarden.taxi.trips import SOURCE_SYSTEM

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
STOPPED = "STOPPED"

STEPS = ("validate", "enrich", "assess", "publish", "match", "audit")

_GATE_METRIC_TYPES = {
    "total_rows": "bigint",
    "passed_rows": "bigint",
    "pass_rate": "double",
    "min_pass_rate": "double",
    "dq_ok": "boolean",
}


@dataclass(frozen=True)
class LakeConfig:
    """Input paths, output locations and thresholds for the lake jobs."""

    raw_trips: str
    zones_csv: str
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    dq_min_pass_rate: float = MIN_PASS_RATE
    high_conf: float = MatchPolicy.auto_merge
    med_conf: float = MatchPolicy.review
    max_age_days: float = MAX_AGE_DAYS
    source_system: str = SOURCE_SYSTEM
    master_format: str = "parquet"
    keep_all_pairs: bool = False
    single_file_exports: bool = False

    @classmethod
    def from_document(cls, document: Mapping[str, Mapping[str, Any]]) -> "LakeConfig":
        """Build a config from a document with ``paths`` and optional ``thresholds`` and ``options``.

        ``paths`` holds ``raw_trips``, ``zones_csv``, ``root`` and any table location overrides.
        """
        locations = dict(document["paths"])
        required_paths = {
            name: locations.pop(name) for name in ("raw_trips", "zones_csv", "root")
        }
        settings = {**document.get("thresholds", {}), **document.get("options", {})}
        return cls(**required_paths, locations=locations, **settings)

    @property
    def policy(self) -> MatchPolicy:
        """The match policy with the configured thresholds."""
        return MatchPolicy(auto_merge=self.high_conf, review=self.med_conf)

    def open_lake(self, spark: SparkSession) -> Lake:
        """Return a ``Lake`` with the configured table locations."""
        return Lake(
            spark,
            self.root,
            self.master_format,
            self.single_file_exports,
            **self.locations,
        )


def run_lake(
    spark: SparkSession,
    config: LakeConfig,
    run: RunContext,
    stop_after: str | None = None,
) -> str:
    """Run the pipeline and return ``SUCCESS``, or ``FAILED`` if the quality gate fails.

    The outcome is written to the run log once, and exceptions are recorded there before being
    re-raised. A run that was interrupted, or stopped after one of the ``STEPS`` by ``stop_after``,
    resumes from its persisted outputs when restarted with the same job name and run ID.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(f"stop_after must be one of {STEPS}")
    lake = config.open_lake(spark)
    run = lake.validated.resume(run)
    results: dict[str, Any] = {}
    try:
        for step in _run_steps(lake, config, run, results):
            log.info("Run %s finished step %s", run.run_id, step)
            if step == stop_after:
                return STOPPED
    except Exception as error:
        outcome_df = _build_outcome_row(
            lake, config, run, FAILED, {**results, "error": str(error)}
        )
        publish(lake.run_log.stage_append(outcome_df, run.step("error")))
        raise
    status = SUCCESS if results["quality_gate"]["dq_ok"] else FAILED
    lake.run_log.append(_build_outcome_row(lake, config, run, status, results), run)
    return status


def _run_steps(
    lake: Lake, config: LakeConfig, run: RunContext, results: dict[str, Any]
) -> Iterator[str]:
    """Run the steps in order, yielding each step name and recording gate metrics in ``results``."""
    if not lake.validated.holds(run):
        validate_trips(
            config.raw_trips,
            config.zones_csv,
            lake.validated,
            run,
            config.source_system,
        )
    yield "validate"
    if lake.curated.holds(run):
        pending_writes, report = [], lake.quality_report.read().first()
        yield "enrich"
    else:
        curated_write, total_rows = earlier_split(lake, run) or _enrich_and_split(
            lake, config, run
        )
        yield "enrich"
        pending_writes = [curated_write]
        report = report_quality(
            lake, lake.validated, total_rows, run, config.dq_min_pass_rate
        )
    results["quality_gate"] = {name: report[name] for name in _GATE_METRIC_TYPES}
    yield "assess"
    if not report.dq_ok:
        _write_alert(lake, run, "QUALITY_GATE_FAILED", results["quality_gate"])
        return
    publish(*pending_writes)
    yield "publish"
    match_zones(lake, config.zones_csv, run, config.policy, config.keep_all_pairs)
    results["freshness"] = check_master_freshness(lake, run, config.max_age_days)
    yield "match"
    audit_orphans(lake, run)
    yield "audit"


@scratch_scope()
def _enrich_and_split(
    lake: Lake, config: LakeConfig, run: RunContext
) -> tuple[StagedWrite, int]:
    lookup = load_lookup(lake.spark, config.zones_csv)
    return split_by_quality(lake, lookup, run)


def check_master_freshness(
    lake: Lake, run: RunContext, max_age_days: float = MAX_AGE_DAYS
) -> dict[str, Any]:
    """Return the master table's freshness metrics. If stale, write an alert instead of failing."""
    freshness = (
        check_freshness(lake.master.read(), "updated_at_utc", utc_now(), max_age_days)
        .first()
        .asDict()
    )
    if freshness["is_stale"]:
        _write_alert(lake, run, "MASTER_STALE", freshness)
    return freshness


def read_run_outcomes(lake: Lake) -> DataFrame:
    """Return each logged outcome with its quality gate metrics, error and the run's alerts."""
    gate_fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _GATE_METRIC_TYPES.items()
    )
    parsed_results = F.from_json(
        "results", f"quality_gate struct<{gate_fields}>, error string"
    )
    outcomes_df = lake.run_log.read().withColumn("results", parsed_results)
    return outcomes_df.select(
        "run_id",
        "job_name",
        "started_at_utc",
        "status",
        "results.quality_gate.*",
        "results.error",
    ).join(lake.alerts.read().select("run_id", "alert"), "run_id", "left")


def build_run_history(lake: Lake) -> DataFrame:
    """Build one row per completed run from the append-only logs.

    Metrics from steps that a run did not reach are null, except ``avg_rule_fail_rate``, which is 0.
    """
    completed_df = read_run_outcomes(lake).filter(F.isnull("error"))
    history_df = completed_df.select("run_id", "status", "total_rows").distinct()
    metric_sources = {
        "avg_rule_fail_rate": (lake.quality_by_domain, "avg_rule_fail_rate", "double"),
        "steward_review_pairs": (
            lake.match_scorecard,
            "steward_review_pairs",
            "bigint",
        ),
        "details": (lake.steward_log, "details", "string"),
    }
    for name, (table, source_col, data_type) in metric_sources.items():
        if table.exists():
            metric_df = table.read().select("run_id", F.col(source_col).alias(name))
            history_df = history_df.join(metric_df, "run_id", "left")
        else:
            history_df = history_df.withColumn(name, F.lit(None).cast(data_type))
    return history_df.fillna({"avg_rule_fail_rate": 0.0})


def _write_alert(
    lake: Lake, run: RunContext, alert_type: str, metrics: Mapping[str, Any]
) -> None:
    log.warning("%s in run %s: %s", alert_type, run.run_id, metrics)
    alert_df = one_row(
        lake.spark,
        **run.stamp("raised_at_utc"),
        alert=alert_type,
        figures=_to_json(metrics),
    )
    lake.alerts.append(alert_df, run.step(alert_type))


def _build_outcome_row(
    lake: Lake,
    config: LakeConfig,
    run: RunContext,
    status: str,
    results: Mapping[str, Any],
) -> DataFrame:
    output_paths = {name: table.path for name, table in lake.tables().items()}
    return one_row(
        lake.spark,
        **run.stamp("started_at_utc"),
        status=status,
        locations=_to_json(
            {
                "raw_trips": config.raw_trips,
                "zones_csv": config.zones_csv,
                **output_paths,
            }
        ),
        results=_to_json(results),
    )


def _to_json(values: Mapping[str, Any]) -> str:
    return json.dumps(values, default=str)
