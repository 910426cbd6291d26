"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams they share, of every length up to a
limit, divided by the geometric mean of their individual counts (a blended-spectrum presence
kernel). Kernel ridge regression fits a one-vs-rest classifier per language, restricted to the span
of a few landmark texts (the Nystroem method).

N-grams are hashed into a fixed number of buckets, so model size does not depend on the texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.documents import text_or_empty
from lakewarden.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# A model uses 1 MiB per language.
MAX_LANGUAGES = 256

_SLOT_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_PER_BATCH = 32
_CHARS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a ``weights`` matrix of shape ``(hash buckets, languages)``.

    ``weights`` is the landmarks' presence matrix times their coefficients, so multiplying a text's
    presence vector by it gives exactly the regression's kernel expansion.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_ngram: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, with one row per language."""
        columns = zip(self.languages, self.weights.T.astype("<f4"))
        rows = [
            (language, column.tobytes(), self.longest_ngram)
            for language, column in columns
        ]
        schema = "language string, weights binary, longest_ngram int"
        spark.createDataFrame(rows, schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        rows = sorted(spark.read.parquet(path).collect())
        weights = np.frombuffer(b"".join(row.weights for row in rows), "<f4")
        return cls(
            tuple(row.language for row in rows),
            weights.reshape(len(rows), 1 << _SLOT_BITS).T.copy(),
            max((row.longest_ngram for row in rows), default=1),
        )


def ngram_presence(text: str, longest_ngram: int) -> np.ndarray:
    """Return a boolean mask of the hash buckets hit by the n-grams of the full, lowercased text."""
    presence = np.zeros(1 << _SLOT_BITS, bool)
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + longest_ngram - 1]
        char_codes = (
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
        )
        hashes = np.zeros_like(char_codes)
        for offset in range(min(longest_ngram, len(char_codes))):
            hashes = (
                hashes[: len(char_codes) - offset] + char_codes[offset:]
            ) * _HASH_MULTIPLIER
            presence[(hashes >> (64 - _SLOT_BITS)).view(np.int64)] = True
    return presence


def _project_texts(
    texts: pa.Array,
    longest_ngram: int,
    get_matrix_rows: Callable[[np.ndarray], np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield batches of normalized presence vectors multiplied by a matrix with a row per bucket."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = texts.slice(start, _TEXTS_PER_BATCH).to_pylist()
        presence = [ngram_presence(text, longest_ngram) for text in batch]
        active_buckets = np.flatnonzero(np.logical_or.reduce(presence))
        vectors = np.array([row.take(active_buckets) for row in presence], np.float32)
        yield vectors @ get_matrix_rows(active_buckets) / np.sqrt(
            vectors.sum(axis=1, keepdims=True)
        )


def _has_letter(text: Column | str) -> Column:
    return text_or_empty(text).rlike(r"\p{L}")


@scratch_scope()
def fit_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 8_192,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``sample_rows`` full texts, roughly balanced across languages.

    Rows with a null label or no letters are ignored, and duplicates count once. If no rows remain,
    the model has no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    labeled_df = docs.select(
        F.col(label_column).cast("string").alias("label"),
        F.col(text_column).alias("text"),
    ).filter(F.col("label").isNotNull() & _has_letter("text"))
    sample_df = _balanced_sample(labeled_df, sample_rows)

    @F.arrow_udf("binary")
    def encode_bitmap(texts: pa.Array) -> pa.Array:
        rows = (
            np.packbits(ngram_presence(text.as_py(), longest_ngram)) for text in texts
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    landmarks_df = sample_df.orderBy("priority", "draw").limit(landmarks)
    landmark_rows = landmarks_df.select(
        "draw", encode_bitmap("text").alias("bits")
    ).collect()
    if not landmark_rows:
        return LanguageModel(
            (), np.zeros((1 << _SLOT_BITS, 0), np.float32), longest_ngram
        )
    presence = np.unpackbits(
        [np.frombuffer(row.bits, np.uint8) for row in landmark_rows], axis=1
    )
    scales = (1 / np.sqrt(presence.sum(axis=1))).astype(np.float32)
    presence_bc = docs.sparkSession.sparkContext.broadcast(
        np.packbits(presence, axis=0).T.copy()
    )

    @F.arrow_udf("array<float>")
    def compute_kernel_row(texts: pa.Array) -> pa.Array:
        def get_landmark_bits(buckets: np.ndarray) -> np.ndarray:
            return np.unpackbits(
                presence_bc.value[buckets], axis=1, count=len(scales)
            ).astype(np.float32)

        batches = _project_texts(texts, longest_ngram, get_landmark_bits)
        return pa.array(
            [row * scales for rows in batches for row in rows], pa.list_(pa.float32())
        )

    table = sample_df.select(
        "draw", "label", compute_kernel_row("text").alias("row")
    ).toArrow()
    presence_bc.destroy()
    table = table.sort_by("draw")
    kernel = np.stack(table["row"].to_numpy()).astype(np.float64)
    landmark_kernel = kernel[
        np.searchsorted(table["draw"], [row.draw for row in landmark_rows])
    ]
    languages, classes = np.unique(table["label"].to_numpy(), return_inverse=True)
    coefficients = np.linalg.lstsq(
        kernel.T @ kernel + ridge * landmark_kernel,
        kernel.T @ np.eye(len(languages))[classes],
    )[0]

    weights = np.zeros((1 << _SLOT_BITS, len(languages)), np.float32)
    for bucket_mask, scale, row in zip(presence, scales, coefficients):
        weights[np.flatnonzero(bucket_mask)] += scale * row
    return LanguageModel(tuple(languages), weights, longest_ngram)


def _balanced_sample(labeled_df: DataFrame, sample_rows: int) -> DataFrame:
    """Sample the distinct rows with the lowest ``priority``, a hash scaled by label frequency."""
    hashed_df = labeled_df.withColumn("draw", F.xxhash64("label", "text"))
    distinct_hashes_df = materialize(hashed_df.select("label", "draw").distinct())
    label_counts_df = materialize(distinct_hashes_df.groupBy("label").count())
    if label_counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    priority = F.shiftrightunsigned("draw", 1).cast("double") * F.col("count")
    sample_keys_df = (
        distinct_hashes_df.join(F.broadcast(label_counts_df), "label")
        .select("draw", priority.alias("priority"))
        .orderBy("priority", "draw")
        .limit(sample_rows)
    )
    return materialize(
        hashed_df.join(F.broadcast(sample_keys_df), "draw").dropDuplicates(["draw"])
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns without a shuffle.

    ``score`` is the predicted language's share of the positive model outputs. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    are broken alphabetically.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages
    longest_ngram = model.longest_ngram

    @F.arrow_udf("language string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        batches = _project_texts(
            texts, longest_ngram, lambda buckets: weights_bc.value.take(buckets, axis=0)
        )
        outputs = np.vstack([np.empty((0, len(languages))), *batches])
        clipped = outputs.clip(min=1e-9)
        labels = pa.array(languages, pa.string()).take(outputs.argmax(axis=1))
        scores = clipped.max(axis=1) / clipped.sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    prediction = F.when(_has_letter(text_column), classify(text_or_empty(text_column)))
    return docs.withColumn("lang_pred", prediction).withColumns(
        {
            "lang_pred": F.coalesce("lang_pred.language", F.lit(UNDETERMINED)),
            "score": F.coalesce("lang_pred.score", F.lit(0.0)),
        }
    )
