"""Pack examples into training sequences using vector bin packing.

An example consumes three resources of a sequence: tokens, one segment, and loss tokens. The
dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time. Among the examples that
fit, it picks the one whose demand vector best aligns with the remaining capacity.

Each input partition is tokenized and packed as a stream of bounded pools. There is no shuffle or
grouping, so a large source or duplicate group cannot cause task skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.documents import text_or_empty
from lakewarden.llm.tokens import TextEncoder

_PIECES_PER_POOL = 2_048
_TEXT_BYTES_PER_CHUNK = 4 << 20
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. Each piece of an example counts as one segment."""

    tokens: int = 2_048
    segments: int = 128
    loss_tokens: int = 2_048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class _Piece(NamedTuple):
    example: Any
    example_tokens: int
    start: int
    ids: np.ndarray
    loss: np.ndarray


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items, one per row of ``demands``, into bins and return the item indices of each bin.

    Each resource is weighted by its average demand. Ties go to the earliest item.
    """
    normalized_demands = demands / capacity
    weighted_demands = normalized_demands * normalized_demands.mean(axis=0) / capacity
    demands_by_resource = demands.T.copy()
    unassigned = np.ones(len(demands), bool)
    bins = []
    while unassigned.any():
        remaining_capacity = capacity.copy()
        items = []
        fits = unassigned.copy()
        while fits.any():
            best = int(
                np.where(fits, weighted_demands @ remaining_capacity, -1).argmax()
            )
            items.append(best)
            remaining_capacity -= demands[best]
            unassigned[best] = fits[best] = False
            fits &= (demands_by_resource <= remaining_capacity[:, None]).all(axis=0)
        bins.append(items)
    return bins


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    *,
    id_column: str = "conv_id",
    segments_column: str = "segments",
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack examples that are arrays of ``(text, loss)``, such as formatted chats.

    Every example ends with ``end_id``, which counts toward the loss if any of its texts does. An
    example is split only if it exceeds a limit on its own, and each token belongs to exactly one
    piece. Null texts and arrays are treated as empty, and null loss flags as false. Rows with null
    or duplicate ids are all packed.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``n_loss_tokens``, ``input_ids``
    (little-endian uint32), ``loss_mask`` (one byte per token) and ``pieces``, an array of
    ``(id, start, length, offset, example_tokens)``. The token ids and mask are padded to the token
    limit unless their length is a power of two. An empty input returns no rows.
    """
    spark = examples.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    segments = F.coalesce(segments_column, F.array())
    input_df = examples.select(
        F.col(id_column).alias("id"),
        F.transform(segments, lambda x: text_or_empty(x["text"]).cast("binary")).alias(
            "texts"
        ),
        F.transform(segments, lambda x: F.coalesce(x["loss"], F.lit(False))).alias(
            "flags"
        ),
    )
    schema = StructType.fromDDL(
        "sequence_id long, n_tokens long, n_loss_tokens long, input_ids binary, loss_mask binary, "
        f"pieces array<struct<id: {input_df.dtypes[0][1]}, start: long, length: long, offset: long, "
        "example_tokens: long>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize(batches, TextEncoder(tokenizer_bc.value), end_id)
        pieces = (
            piece for example in tokenized for piece in _split_example(example, limits)
        )
        sequences = enumerate(
            _pack_pools(pieces, limits), TaskContext.get().partitionId() << 32
        )
        rows = (
            _build_sequence_row(seq_id, seq, limits.tokens, pad_id)
            for seq_id, seq in sequences
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    # Sorting by hash randomizes row order within a partition and keeps task retries deterministic.
    return input_df.sortWithinPartitions(F.xxhash64(*input_df.columns)).mapInArrow(
        pack_partition, schema
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **special_ids: int,
) -> DataFrame:
    """Pack plain documents with ``pack_examples``, counting every token toward the loss."""
    segment = F.struct(F.col(text_column).alias("text"), F.lit(True).alias("loss"))
    examples = docs.select(
        F.col(id_column).alias("id"), F.array(segment).alias("segments")
    )
    return pack_examples(
        examples, tokenizer_path, limits, id_column="id", **special_ids
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``input_ids`` and their CRC-32."""
    first_byte = 4 * F.col("offset") + 1
    byte_count = 4 * F.col("length")
    token_ids = F.substring("input_ids", first_byte.cast("int"), byte_count.cast("int"))
    return sequences.select("sequence_id", "input_ids", F.inline("pieces")).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        token_ids.alias("input_ids"),
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_Piece]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        chunk_size = max(1, len(batch) * _TEXT_BYTES_PER_CHUNK // max(1, batch.nbytes))
        for start in range(0, len(batch), chunk_size):
            examples = batch.slice(start, chunk_size).to_pylist()
            encoded = iter(
                encoder.encode([text for row in examples for text in row["texts"]])
            )
            for example in examples:
                parts = [*islice(encoded, len(example["texts"])), end_token]
                loss_flags = [*example["flags"], any(example["flags"])]
                token_ids = np.concatenate(parts)
                loss_mask = np.repeat(loss_flags, [len(part) for part in parts])
                yield _Piece(example["id"], len(token_ids), 0, token_ids, loss_mask)


def _split_example(example: _Piece, limits: SequenceLimits) -> Iterator[_Piece]:
    start = 0
    while start < len(example.ids):
        end = start + limits.tokens
        loss_positions = np.flatnonzero(example.loss[start:end])
        if len(loss_positions) > limits.loss_tokens:
            end = start + int(loss_positions[limits.loss_tokens])
        yield example._replace(
            start=start, ids=example.ids[start:end], loss=example.loss[start:end]
        )
        start = end


def _pack_pools(
    pieces: Iterator[_Piece], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    """Pack one pool at a time, carrying the least-filled sequences over to be repacked."""
    capacity = np.array(astuple(limits), float)
    carryover: list[list[_Piece]] = []
    while new_pieces := list(islice(pieces, _PIECES_PER_POOL)):
        pool = [piece for sequence in carryover for piece in sequence] + new_pieces
        demands = np.array(
            [(len(piece.ids), 1, np.count_nonzero(piece.loss)) for piece in pool], float
        )
        bins = pack_bins(demands, capacity)
        bins.sort(key=lambda items: sum(len(pool[item].ids) for item in items))
        sequences = [[pool[item] for item in items] for items in bins]
        num_carryover = np.searchsorted(
            np.cumsum([len(items) for items in bins]), _PIECES_PER_POOL // 8
        )
        carryover = sequences[:num_carryover]
        yield from sequences[num_carryover:]
    yield from carryover


def _build_sequence_row(
    sequence_id: int, pieces: list[_Piece], max_length: int, pad_id: int
) -> dict:
    offsets = np.cumsum([0, *(len(piece.ids) for piece in pieces)]).tolist()
    padding = 0 if offsets[-1].bit_count() == 1 else max_length - offsets[-1]
    token_ids = np.concatenate(
        [*(piece.ids for piece in pieces), np.full(padding, pad_id, np.uint32)]
    )
    loss_mask = np.concatenate(
        [*(piece.loss for piece in pieces), np.zeros(padding, bool)]
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": offsets[-1],
        "n_loss_tokens": np.count_nonzero(loss_mask),
        "input_ids": token_ids.astype("<u4", copy=False).tobytes(),
        "loss_mask": loss_mask.tobytes(),
        "pieces": [
            (piece.example, piece.start, len(piece.ids), offset, piece.example_tokens)
            for piece, offset in zip(pieces, offsets)
        ],
    }
