"""Row-level data quality rules and helpers for splitting a DataFrame into valid and invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.structures import all_of, empty_string_array


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that every row should satisfy. Skipped if a column in ``needs`` is missing."""

    name: str
    condition: Column
    needs: tuple[str, ...] = ()

    @cached_property
    def holds(self) -> Column:
        """Whether the row passes the rule. A null result counts as a failure."""
        return self.condition.eqNullSafe(True)

    @cached_property
    def broken(self) -> Column:
        """Whether the row fails the rule; the negation of ``holds``."""
        return ~self.holds


def not_null(name: str, column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(name, F.isnotnull(column), (column,))


def non_negative(name: str, column: str) -> Rule:
    """Require the column to be null or at least 0."""
    return Rule(name, _true_if_null(F.col(column) >= 0), (column,))


def in_range(
    name: str, column: str, low: float, high: float, allowed: Sequence[float] = ()
) -> Rule:
    """Require the column to be null, between ``low`` and ``high`` inclusive, or in ``allowed``."""
    value = F.col(column)
    return Rule(
        name, _true_if_null(value.between(low, high) | value.isin(*allowed)), (column,)
    )


def ordered(name: str, lower_col: str, upper_col: str) -> Rule:
    """Require both columns to be non-null and ``lower_col <= upper_col``."""
    return Rule(name, F.col(lower_col) <= F.col(upper_col), (lower_col, upper_col))


def _true_if_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(True))


def get_applicable_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules whose required columns all exist in ``df`` (case-insensitive)."""
    available_cols = {name.lower() for name in df.columns}
    return [
        rule
        for rule in rules
        if all(name.lower() in available_cols for name in rule.needs)
    ]


def passes_all_rules(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true for rows passing all applicable rules."""
    return all_of(rule.holds for rule in get_applicable_rules(df, rules))


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a pass flag per applicable rule, ``dq_pass``, and ``failed_rules`` in rule order."""
    rules = get_applicable_rules(df, rules)
    flags = {rule.name: F.col(rule.name) for rule in rules}
    failed = F.array_compact(
        F.array(*(F.when(~flag, name) for name, flag in flags.items()))
    )
    is_valid = all_of(flags.values())
    return df.withColumns({rule.name: rule.holds for rule in rules}).withColumns(
        {
            "dq_pass": is_valid,
            "failed_rules": F.when(is_valid, empty_string_array()).otherwise(failed),
        }
    )


def filter_passing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that pass all applicable rules. Simple predicates are pushed down to the scan."""
    return df.filter(all_of(rule.condition for rule in get_applicable_rules(df, rules)))


def filter_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that fail any applicable rule, with flags and ``failed_rules``, for quarantine.

    The result is rebalanced because each input partition contains only a few failing rows.
    """
    invalid_df = df.filter(~passes_all_rules(df, rules)).hint("rebalance")
    return flag_rows(invalid_df, rules).drop("dq_pass")


def count_failure_combinations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rows per combination of failed rules, to show which rules fail together."""
    failed_rules = [
        F.when(rule.broken, rule.name) for rule in get_applicable_rules(df, rules)
    ]
    return (
        df.groupBy(F.concat_ws(",", *failed_rules).alias("failed_rules"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "failed_rules", (F.col("failed_rules") == "").alias("dq_pass"), "row_count"
        )
    )
