"""Column resolution for feeds whose column names vary in spelling and case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakewarden.errors import MissingColumnError
from lakewarden.functions.text import parse_integer
from lakewarden.functions.times import to_utc_timestamp_ntz


def find_column(df: DataFrame, *candidates: str) -> str | None:
    """Return the actual column name of the first candidate found (case-insensitive), or None."""
    name_lookup = {name.lower(): name for name in df.columns}
    return next(
        (
            name_lookup[name.lower()]
            for name in candidates
            if name.lower() in name_lookup
        ),
        None,
    )


def require_column(df: DataFrame, *candidates: str) -> str:
    """Like ``find_column``, but raise ``MissingColumnError`` if no candidate matches."""
    column_name = find_column(df, *candidates)
    if column_name is None:
        raise MissingColumnError(
            f"Missing column {' or '.join(candidates)} among {df.columns}"
        )
    return column_name


def get_timestamp_column(df: DataFrame, name: str) -> Column:
    """Convert a date, timestamp or string column to a UTC timestamp; null if unparseable."""
    return to_utc_timestamp_ntz(F.col(name), df.schema[name].dataType)


def get_id_column(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string column to a 64-bit id; non-integer strings become null."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_integer(F.col(name))
    return F.col(name).try_cast("long")
