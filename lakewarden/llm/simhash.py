"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.covering import link_fingerprints
from lakewarden.llm.documents import (
    select_rows_by_key,
    row_key,
    dedup_sort_key,
    text_or_empty,
)
from lakewarden.operators.graph import connected_components
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize

_SEED = 42
# Long texts are processed in chunks of about this many bytes, each ending on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    overlap_words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = overlap_words + chunk[0].lower().split()
        word_count += len(words) - len(overlap_words)
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        overlap_words = words[max(0, len(words) - shingle_words + 1) :]
    if 0 < word_count < shingle_words:
        yield np.array(
            [xxhash.xxh64_intdigest(b" ".join(overlap_words), _SEED)], np.uint64
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64).item()


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle; one that is null or has no words yields 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text_or_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group documents transitively linked by fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: its id, ``fingerprint``, ``component_id`` (the group's minimum id,
    null only if all its ids are null), ``row_key`` and ``keeper_key`` (the key of the row with that
    minimum id). Texts without words share fingerprint 0 and are linked like any others.
    Fingerprints are deduplicated before the search, so exact copies do not add to its cost. Empty
    input returns no rows.
    """
    rows = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            row_key(docs).alias("row_key"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(dedup_sort_key("id", "row_key")).alias("senior")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    labelled = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "label"), "fingerprint", "left"
        ).withColumn("label", F.coalesce("label", "fingerprint"))
    )
    representatives = materialize(
        labelled.groupBy("label").agg(F.min("senior").alias("keeper"))
    )
    groups = skew_join(labelled, representatives, ["label"]).select(
        "fingerprint", "keeper"
    )
    return skew_join(rows, groups, ["fingerprint"]).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
        "row_key",
        F.col("keeper.key").alias("keeper_key"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` group."""
    groups = find_near_duplicates(docs, **options)
    return select_rows_by_key(
        docs, groups.filter(F.col("row_key") == F.col("keeper_key"))
    )
