"""Helpers for building arrays, JSON objects, sort keys and compound conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def literal_columns(values: Mapping[str, str | float]) -> dict[str, Column]:
    """Convert constants to literal columns for use with ``withColumns``."""
    return {name: F.lit(value) for name, value in values.items()}


def empty_string_array() -> Column:
    """Return an empty ``array<string>``."""
    return F.array().cast("array<string>")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # concat supports codegen, whereas filtering an array with a lambda does not.
    empty_array = empty_string_array()
    name_arrays = [
        F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
        for name, condition in conditions.items()
    ]
    return F.concat(empty_array, *name_arrays)


def json_object(**fields: Column | str) -> Column:
    """Serialize the named columns or constants to a JSON string, keeping null fields."""
    columns = [F.lit(value).alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def nulls_last_sort_key(*names: str) -> Column:
    """Build a struct that sorts by the named columns, each ascending with nulls last."""
    return F.struct(*(expr for name in names for expr in (F.isnull(name), F.col(name))))
