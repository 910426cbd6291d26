"""Single-scan column profiling with mergeable sketches; only the sketches are shuffled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import sum_or_zero
from lakewarden.sources.files import literal_rows


def profile_columns(df: DataFrame, by: str, sketch_bits: int = 14) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column except ``by``.

    Returns one row per column and value of ``by``, plus one table-level row per column where ``by``
    is null. ``by`` must be non-null in the input. The default HLL sketch has a standard error
    below 1%.
    """

    def build_profile(col_name: str) -> Column:
        value_hash = F.when(F.isnotnull(col_name), F.xxhash64(col_name))
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(col_name)).alias("null_count"),
            F.hll_sketch_agg(value_hash, sketch_bits).alias("sketch"),
        )

    col_names = df.drop(by).columns
    profiles_df = df.groupBy(by).agg(
        F.array(*map(build_profile, col_names)).alias("profiles")
    )
    rollup_key = F.explode(F.array(by, F.lit(None))).alias(by)
    placeholder_rows = [{"column_name": col_name} for col_name in col_names]
    return (
        profiles_df.select(rollup_key, "profiles")
        .select(by, F.inline("profiles"))
        .unionByName(
            literal_rows(df.sparkSession, placeholder_rows, "column_name string"), True
        )
        .groupBy(by, "column_name")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            sum_or_zero("null_count").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            ),
        )
    )


def compute_quantiles_by_group(
    df: DataFrame,
    by: str,
    measures: Mapping[str, Column],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row of approximate quantiles per group and measure, ignoring nulls and NaNs."""

    def summarize(name: str, measure: Column) -> Column:
        value = F.when(~F.isnan(measure), measure)
        percentiles = F.percentile_approx(
            value, list(quantiles.values()), round(1 / rank_error)
        )
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("value_count"),
            *(percentiles[index].alias(label) for index, label in enumerate(quantiles)),
        )

    summaries = F.array(
        *(summarize(name, measure) for name, measure in measures.items())
    )
    return (
        df.groupBy(by)
        .agg(summaries.alias("measures"))
        .select(by, F.inline("measures"))
        .filter(F.col("value_count") > 0)
    )
