"""Word splitting, row key and row selection helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# to_json truncates timestamps to milliseconds by default.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_or_empty(text: Column | str) -> Column:
    """Return the text, or an empty string if it is null."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def columns_except(docs: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except ``excluded``, quoting names to handle special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.drop(*excluded).columns
    ]


def content_hash(content: Column | str) -> Column:
    """Return the first 16 bytes of a string or binary column's SHA-256, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key(docs: DataFrame) -> Column:
    """Hash all columns into a row key, since ids may be null or duplicated."""
    return content_hash(
        F.to_json(F.struct(docs["*"]), _FULL_PRECISION_TIMESTAMP_OPTIONS)
    )


def dedup_sort_key(id_column: str, key_column: str) -> Column:
    """Build a sort key that orders documents by id (nulls last), breaking ties by row key."""
    return F.struct(
        F.isnull(id_column).alias("anonymous"),
        F.col(id_column).alias("id"),
        F.col(key_column).alias("key"),
    )


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Return distinct rows as ``(row_key, row)``, deduplicating map-side before the shuffle."""
    keyed_df = docs.select(
        row_key(docs).alias("row_key"), F.struct(docs["*"]).alias("row")
    )
    return keyed_df.dropDuplicates(["row_key"])


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys_df``."""
    return distinct_rows(docs).join(keys_df, "row_key", "left_semi").select("row.*")
