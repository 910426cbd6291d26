"""Text normalization, parsing and hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_SEPARATOR = "||"
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def normalize(text: Column) -> Column:
    """Uppercase the text, replace each run of characters outside A-Z0-9 with a space, and trim."""
    # Replace "i" first: it is the only letter whose uppercase form depends on the system locale.
    upper = F.upper(F.replace(text.cast("string"), F.lit("i"), F.lit("I")))
    return F.trim(F.regexp_replace(upper, "[^A-Z0-9]+", " "))


def first_word(text: Column) -> Column:
    """Return the text before the first space."""
    return F.substring_index(text, " ", 1)


def last_word(text: Column) -> Column:
    """Return the text after the last space."""
    return F.substring_index(text, " ", -1)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; return null for any other text."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[+-]?\d+\z"), trimmed.try_cast("long"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))


def unquote_csv_field(field: Column) -> Column:
    """Unquote a CSV field; empty fields become null."""
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def raw_change_hash(attributes: Sequence[Column | str]) -> Column:
    """Return the SHA-256 hash of the untrimmed attributes, skipping nulls."""
    return F.sha2(F.concat_ws(_HASH_SEPARATOR, *attributes), 256)


def change_hash(attributes: Sequence[Column | str]) -> Column:
    """Return the SHA-256 hash of the trimmed attributes, treating nulls as empty strings."""
    return raw_change_hash(
        [F.coalesce(F.trim(value), F.lit("")) for value in attributes]
    )
