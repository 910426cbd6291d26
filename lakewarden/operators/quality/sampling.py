"""Uniform, deterministic sampling of rows that fail data quality rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.structures import names_where
from lakewarden.operators.quality.rules import (
    Rule,
    get_applicable_rules,
    passes_all_rules,
)
from lakewarden.sources.scratch import materialize


def sample_failures(
    df: DataFrame, rules: Sequence[Rule], per_rule: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_rule`` failing rows for each rule.

    Each failing row gets an exponentially distributed sort key from a hash of its values, and the
    smallest keys are selected, so the sample is independent of the input partitioning. Duplicate
    rows would share a hash, so their smallest keys are generated directly as order statistics:
    among ``n`` exponential variates, the spacing before the ``k``-th smallest is exponential with
    rate ``n - k + 1`` (Renyi, 1953).
    """
    failed_rules = names_where(
        {rule.name: rule.broken for rule in get_applicable_rules(df, rules)}
    )
    failures_df = materialize(
        df.filter(~passes_all_rules(df, rules))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("rule_name", F.explode(failed_rules))
    )
    failure_counts_df = failures_df.groupBy("rule_name").agg(
        F.sum("_copies").alias("failed_rows")
    )

    def add_spacing(acc: Column, k: Column) -> Column:
        hash_bits = F.xxhash64(F.lit(seed), "rule_name", "_values", k)
        uniform = (F.shiftrightunsigned(hash_bits, 11) + 1) / 2.0**53
        return acc - F.log(uniform) / (F.col("_copies") - k + 1)

    candidates_df = failures_df.select(
        "*",
        F.struct(*df.columns).cast("string").alias("_values"),
        F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(per_rule)))).alias(
            "_turn"
        ),
    ).withColumn(
        "_wait", F.aggregate(F.sequence(F.lit(1), "_turn"), F.lit(0.0), add_spacing)
    )
    # Spark applies rank limits of up to 1,000 within each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("rule_name").orderBy("_wait", "_values")
    )
    return (
        candidates_df.withColumn("_place", rank)
        .filter(F.col("_place") <= per_rule)
        .join(F.broadcast(failure_counts_df), "rule_name")
        .select("rule_name", "failed_rows", *df.columns)
    )
