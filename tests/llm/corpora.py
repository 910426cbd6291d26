"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "row_key",
        "doc",
        "digest",
        "fingerprint",
        "hash",
        "size",
        "number",
        "quality",
    ),
    *(
        "kept",
        "score",
        "spans",
        "shard",
        "n_bytes",
        "removed",
        "ranges",
        "position",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words; texts from different seeds share no passage."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(3)
        )[:-1]

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(num_words // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    return [
        *(
            (doc_id, generate_text(doc_id), "en", f"s{doc_id % 3}")
            for doc_id in range(20, 40)
        ),
        (1, None, "en", "s0"),
        (2, "", None, None),
        (3, " \t\n\x0b\x0c\r", "en", "blank"),
        (4, "Zwei Wörter", "de", "s1"),
        (5, generate_text(5, 60_000), "en", "s1"),
        (
            6,
            "港口 \U0001f600 ß\N{NO-BREAK SPACE}x\x00y\x1c\x85 " + generate_text(6),
            None,
            None,
        ),
        *[(7, generate_text(7), "en", "s2")] * 3,
        (8, generate_text(8), "en", "s0"),
        (8, generate_text(9), "en", "s0"),
        (-9, generate_text(20).replace(" ", " \t"), "en", "s0"),
        (None, generate_text(21), "en", "s1"),
        *[(None, generate_text(10), "en", None)] * 2,
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_table_rows(folder: str, table: str = "documents") -> list[tuple]:
    """Read a table's rows as tuples, limited to the first four columns."""
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return [tuple(row.values())[:4] for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
