"""Flag invalid feed rows and repair dimension keys that fail integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.structures import all_of
from lakewarden.functions.text import change_hash, raw_change_hash
from lakewarden.operators.dimension.audits import check_integrity, get_rolled_back_runs
from lakewarden.operators.dimension.merge import with_change_hash
from lakewarden.operators.dimension.spec import DimensionSpec
from lakewarden.operators.ordering import number_rows
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize

_REPAIRED_COLUMNS = ("effective_to", "is_current", "hashdiff")


def find_invalid_rows(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return all staged rows, trimmed if ``spec.trimmed`` is set, with a rejection ``reason``.

    The first matching reason applies: ``NULL_KEY``, ``NULL_ATTRIBUTE``, ``CONFLICT`` if a key's
    complete rows differ within a run, or ``REPEAT`` for all but one of them if they are duplicates.
    Rows with a null reason pass all feed checks.
    """
    # Materialized row IDs distinguish rows that are exact duplicates.
    numbered = with_change_hash(staged, spec).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    rows = materialize(numbered)
    values = F.struct(*spec.attributes)
    is_complete = all_of(F.isnotnull(name) for name in spec.attributes)
    key_stats = (
        rows.filter(is_complete)
        .groupBy("run_id", spec.key)
        .agg(
            (F.min(values) != F.max(values)).alias("_disagree"),
            F.min("_row").alias("_first"),
        )
    )
    reason = (
        F.when(F.isnull(spec.key), "NULL_KEY")
        .when(~is_complete, "NULL_ATTRIBUTE")
        .when(F.col("_disagree"), "CONFLICT")
        .when(F.col("_row") != F.col("_first"), "REPEAT")
    )
    joined = skew_join(rows, key_stats, ["run_id", spec.key], "left")
    return joined.select(*staged.columns, reason.alias("reason"))


def repair_versions(
    dimension: DataFrame, headers: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Repair ``effective_to``, ``is_current`` and ``hashdiff`` across the dimension.

    Returns every version, with the original and repaired values in ``before`` and ``after``.

    For keys that fail ``check_integrity``, versions from rolled-back runs get an empty interval.
    Each remaining version ends where the next one starts, and the latest becomes current. Keys that
    pass keep their intervals, including gaps. All hashes are recomputed. The repair is idempotent.
    """
    failures = check_integrity(dimension, headers, spec).filter(~F.col("passed"))
    invalid_keys = materialize(failures.select(spec.key, F.lit(True).alias("_unsound")))
    flagged = skew_join(dimension, invalid_keys, [spec.key], "left")
    rolled_back_runs = get_rolled_back_runs(headers, spec)
    flagged = skew_join(
        flagged, rolled_back_runs, ["source_run_id"], "left", census=dimension
    )
    should_invalidate = F.col("_unsound") & F.col("_rolled_back")
    should_rebuild = F.col("_unsound") & F.isnull("_rolled_back")
    repaired_columns = {
        "effective_to": F.when(should_invalidate, F.col("effective_from"))
        .when(should_rebuild, F.col("_next_start"))
        .otherwise(F.col("effective_to")),
        "is_current": F.when(should_invalidate, False)
        .when(should_rebuild, F.isnull("_next_start"))
        .otherwise(F.col("is_current")),
        "hashdiff": (change_hash if spec.trimmed else raw_change_hash)(spec.attributes),
    }
    return (
        flagged.join(
            _get_next_version_starts(flagged.filter(should_rebuild), spec),
            spec.surrogate_key,
            "left",
        )
        .withColumns({"before": F.struct(*_REPAIRED_COLUMNS), **repaired_columns})
        .select(
            *dimension.columns, "before", F.struct(*_REPAIRED_COLUMNS).alias("after")
        )
    )


def _get_next_version_starts(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the ``effective_from`` of each version's successor as ``_next_start``.

    Uses a self-join on row number so that a hot key is not processed by a single task.
    """
    sort_columns = [spec.key, "effective_from", spec.surrogate_key]
    numbered = number_rows(versions.select(sort_columns), sort_columns, "_place")
    successors = numbered.select(
        spec.key,
        (F.col("_place") - 1).alias("_place"),
        F.col("effective_from").alias("_next_start"),
    )
    joined = numbered.join(successors, [spec.key, "_place"])
    return materialize(joined.select(spec.surrogate_key, "_next_start"))
