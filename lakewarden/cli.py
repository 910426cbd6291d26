"""Run a lake or dimension job. Exits with status 1 if a quality gate or check fails."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.operators.dimension.feed_checks import STALE
from lakewarden.operators.dimension.stewardship import DONE
from lakewarden.operators.governance import FAILED
from lakewarden.plans import (
    dimension_flow,
    ingest,
    lake_flow,
    recovery,
    staging,
    stewardship,
)
from lakewarden.plans.dimension_apply import merge_unchecked
from lakewarden.plans.dimension_store import DimensionStore
from lakewarden.plans.lake_flow import LakeConfig
from lakewarden.plans.matching import match_zones
from lakewarden.plans.orphan_audit import audit_orphans
from lakewarden.plans.quality_gate import run_quality_gate
from lakewarden.session import build_session
from lakewarden.sources.database import DatabaseTable
from lakewarden.sources.feeds import FeedSource, read_feed
from lakewarden.taxi.zones import (
    UNTRIMMED_ZONE_DIMENSION,
    ZONE_DIMENSION,
    ZONE_FEED_LAYOUT,
)

log = logging.getLogger(__name__)

# A command returns False if a gate or check rejects the run.
Command = Callable[[SparkSession, Namespace, RunContext], bool | None]


def _run_lake_flow(spark: SparkSession, args: Namespace, run: RunContext) -> bool:
    """Run the lake flow end to end."""
    return (
        lake_flow.run_lake(spark, args.config, run, args.stop_after) != lake_flow.FAILED
    )


def _validate(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Validate the raw trips and write the validated table."""
    config = args.config
    validated = args.config.open_lake(spark).validated
    ingest.validate_trips(
        config.raw_trips, config.zones_csv, validated, run, config.source_system
    )


def _enrich(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Enrich the validated trips with durations and zones and write the curated table."""
    lake = args.config.open_lake(spark)
    ingest.enrich_trips(lake.validated, args.config.zones_csv, lake.curated, run)


def _check_quality(spark: SparkSession, args: Namespace, run: RunContext) -> bool:
    """Run data quality checks on the curated table and keep only the rows that pass."""
    return run_quality_gate(
        args.config.open_lake(spark), run, args.config.dq_min_pass_rate
    ).dq_ok


def _match(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Match duplicate zones and write the golden records to the master table."""
    config = args.config
    lake = args.config.open_lake(spark)
    match_zones(lake, config.zones_csv, run, config.policy, config.keep_all_pairs)


def _audit(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Find curated trips that reference zones missing from the master table."""
    audit_orphans(args.config.open_lake(spark), run)


def _print_history(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Print the metrics of each finished lake flow run as a line of JSON."""
    history_df = lake_flow.build_run_history(args.config.open_lake(spark))
    for row in history_df.orderBy("run_id").toLocalIterator():
        print(json.dumps(row.asDict()))


def _run_dimension_flow(spark: SparkSession, args: Namespace, run: RunContext) -> bool:
    """Stage a zone feed, validate it and apply it to the dimension."""
    store = DimensionStore(spark, args.store, ZONE_DIMENSION)
    outcomes_df = dimension_flow.run_dimension_flow(
        store, _build_feed_source(args), ZONE_FEED_LAYOUT, run, args.strict
    )
    outcomes_df.show(truncate=False)
    return outcomes_df.filter(F.col("status") == FAILED).isEmpty()


def _stage(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Append a zone feed to the staging table without applying it."""
    staging.load_feed(
        DimensionStore(spark, args.store, ZONE_DIMENSION),
        _build_feed_source(args),
        ZONE_FEED_LAYOUT,
        run,
    )


def _stage_database(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Append a zone feed to a staging table in a relational database."""
    feed_df = read_feed(spark, _build_feed_source(args), ZONE_FEED_LAYOUT, run).rows
    staging.append_runs_to_database(feed_df, DatabaseTable(spark, **args.connection))


def _merge(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Merge a zone feed into a dimension in the lake without validation or trimming."""
    store = DimensionStore(spark, args.store, UNTRIMMED_ZONE_DIMENSION)
    merge_unchecked(store, _build_feed_source(args), ZONE_FEED_LAYOUT, run)


def _approve(spark: SparkSession, args: Namespace, run: RunContext) -> bool:
    """Approve an applied run."""
    store = DimensionStore(spark, args.store, ZONE_DIMENSION)
    return (
        stewardship.approve_run(store, args.applied_run, run.actor, run.run_at) == DONE
    )


def _rollback(spark: SparkSession, args: Namespace, run: RunContext) -> bool:
    """Roll back an applied run."""
    store = DimensionStore(spark, args.store, ZONE_DIMENSION)
    return (
        stewardship.roll_back_run(store, args.applied_run, run.actor, run.run_at)
        == DONE
    )


def _resubmit(spark: SparkSession, args: Namespace, run: RunContext) -> bool:
    """Quarantine the invalid rows of failed runs and resubmit the rest as corrected runs."""
    path_overrides = {
        name: path
        for name in ("staging", "quarantine")
        if (path := getattr(args, name))
    }
    store = DimensionStore(spark, args.store, ZONE_DIMENSION, **path_overrides)
    result_df = recovery.resubmit_failed_runs(store, run, args.failed_runs)
    outcome_counts = dict(result_df.groupBy("outcome").count().collect())
    log.info("Rows by outcome: %s", outcome_counts)
    return STALE not in outcome_counts


def _repair(spark: SparkSession, args: Namespace, run: RunContext) -> None:
    """Repair the dimension's current flags, validity intervals and change hashes."""
    store = DimensionStore(spark, args.store, ZONE_DIMENSION)
    repaired_count = recovery.repair_dimension(store, run).count()
    log.info("Repaired %d versions; see %s", repaired_count, store.repairs.path)


def _build_feed_source(args: Namespace) -> FeedSource:
    return FeedSource(
        args.feed, args.format, not args.no_header, args.schema, args.run_per_file
    )


def _read_json(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from error


def _read_config(path: str) -> LakeConfig:
    try:
        return LakeConfig.from_document(_read_json(path))
    except (KeyError, TypeError) as error:
        raise ArgumentTypeError(
            f"{path} has a missing or unknown entry: {error}"
        ) from error


def _build_parser() -> ArgumentParser:
    run_opts, lake_opts, store_opts, feed_opts, stewardship_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    run_opts.add_argument(
        "--run-id", help="the id of a run to continue; a new one by default"
    )
    run_opts.add_argument("--job-name", help="the command's name by default")
    run_opts.add_argument(
        "--actor", help="who is recorded as acting; the current user by default"
    )
    run_opts.add_argument("--trigger", help="what started the run; manual by default")
    run_opts.add_argument("--data-owner", help="the team that answers for the data")
    lake_opts.add_argument(
        "--config", required=True, type=_read_config, help="a local JSON file"
    )
    store_opts.add_argument(
        "--store", required=True, help="the folder of the dimension's tables"
    )
    feed_opts.add_argument("--feed", required=True, help="a file or a folder of files")
    feed_opts.add_argument(
        "--format", default="csv", help="csv (the default) or parquet"
    )
    feed_opts.add_argument(
        "--no-header", action="store_true", help="the CSV files have no header"
    )
    feed_opts.add_argument(
        "--schema", help="the columns of CSV files without a header, as DDL"
    )
    feed_opts.add_argument(
        "--run-per-file", action="store_true", help="name a run after each file"
    )
    stewardship_opts.add_argument(
        "applied_run", help="the id of the run that made the versions"
    )

    parser = ArgumentParser(prog="lakewarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[run_opts, *parents], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("lake", _run_lake_flow, lake_opts).add_argument(
        "--stop-after", choices=lake_flow.STEPS
    )
    add_command("validate", _validate, lake_opts)
    add_command("enrich", _enrich, lake_opts)
    add_command("quality", _check_quality, lake_opts)
    add_command("match", _match, lake_opts)
    add_command("audit", _audit, lake_opts)
    add_command("history", _print_history, lake_opts)
    add_command("dimension", _run_dimension_flow, store_opts, feed_opts).add_argument(
        "--strict", action="store_true", help="apply nothing if any run fails a check"
    )
    add_command("stage", _stage, store_opts, feed_opts)
    add_command("stage-database", _stage_database, feed_opts).add_argument(
        "--connection",
        required=True,
        type=_read_json,
        help="a JSON file of url, name, properties",
    )
    add_command("merge", _merge, store_opts, feed_opts)
    add_command("approve", _approve, store_opts, stewardship_opts)
    add_command("rollback", _rollback, store_opts, stewardship_opts)
    resubmit = add_command("resubmit", _resubmit, store_opts)
    resubmit.add_argument(
        "failed_runs", nargs="*", help="run ids; all failed runs by default"
    )
    resubmit.add_argument(
        "--staging", help="the staging table, if it lies outside the store"
    )
    resubmit.add_argument(
        "--quarantine", help="where offending rows go; in the store by default"
    )
    add_command("repair", _repair, store_opts)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakewarden").setLevel(logging.INFO)

    context_args = {
        field.name: getattr(args, field.name, None) for field in fields(RunContext)
    }
    context_args["job_name"] = args.job_name or args.name
    spark = build_session(f"lakewarden {context_args['job_name']}")
    run = RunContext(
        **{name: value for name, value in context_args.items() if value is not None}
    )
    log.info("Starting run %s of job %s", run.run_id, run.job_name)
    rejected = args.command(spark, args, run) is False
    log.info("Run %s %s", run.run_id, "was refused" if rejected else "has ended")
    return int(rejected)
