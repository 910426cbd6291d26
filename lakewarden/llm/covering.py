"""Hamming-distance similarity join on 64-bit fingerprints via anchor points (Afrati et al., 2012).

The anchors are the codewords of a Hamming code, whose covering radius is 1: every bit string has
exactly one *home* anchor at most one bit away. Each string is replicated to all anchors within the
covering radius plus the threshold, which includes the home anchor of every string within the
threshold.

Over all 64 bits, a threshold of 3 would require about ten thousand copies per fingerprint. The code
is therefore applied to blocks short enough that two matching fingerprints differ by at most one bit
in some block. A threshold of 3 then requires 32 copies, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import integer_divide
from lakewarden.operators.ordering import with_running_total
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize

_COVERING_RADIUS = 1


@dataclass(frozen=True)
class AnchorCode:
    """The Hamming code applied to each fingerprint block for a given ``max_distance``."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < 16:
            raise ValueError("The distance must be from 0 to 15 bits")

    @property
    def blocks(self) -> int:
        """The block count: the smallest power of two giving a per-block threshold of at most 1."""
        return 1 << (self.max_distance // 2).bit_length()

    @property
    def length(self) -> int:
        """The codeword length in bits. The last bit of a block is ignored when choosing anchors."""
        return 64 // self.blocks - 1

    def anchors(self, fingerprints_df: DataFrame, *, home_only: bool) -> DataFrame:
        """Return an ``(anchor, fingerprint)`` row per anchor a fingerprint is replicated to."""
        radius = _COVERING_RADIUS + (
            0 if home_only else self.max_distance // self.blocks
        )
        words = [
            F.shiftrightunsigned("fingerprint", offset).bitwiseAND(
                (1 << self.length) - 1
            )
            for offset in range(0, 64, self.length + 1)
        ]
        flip_masks = F.array(
            *(F.lit(masks).cast("array<long>") for masks in self._flips(radius))
        )
        anchor = F.shiftleft(F.col("block").cast("long"), self.length).bitwiseOR(
            F.col("word").bitwiseXOR(F.col("flip"))
        )
        return (
            fingerprints_df.select(
                "fingerprint", F.posexplode(F.array(*words)).alias("block", "word")
            )
            .withColumn("flip", F.explode(flip_masks[self._syndrome(F.col("word"))]))
            .select(anchor.alias("anchor"), "fingerprint")
        )

    def _syndrome(self, word: Column) -> Column:
        """Return the XOR of the 1-based positions of the set bits, which is 0 for a codeword."""
        parities = []
        for parity_bit in range(self.length.bit_length()):
            mask = sum(
                1 << bit for bit in range(self.length) if (bit + 1) >> parity_bit & 1
            )
            parities.append(F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << parity_bit))
        return sum(parities)

    def _flips(self, radius: int) -> list[list[int]]:
        """Return, per syndrome, all XOR masks of up to ``radius`` bits that yield a codeword."""
        masks_by_syndrome = [[] for _ in range(self.length + 1)]
        for weight in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), weight):
                masks_by_syndrome[reduce(xor, positions, 0)].append(
                    sum(1 << (pos - 1) for pos in positions)
                )
        return masks_by_syndrome


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = 1_024
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints within ``max_distance``.

    The edges yield the same connected components as the full set of matching pairs. Fingerprints
    sharing a home anchor are split into tiles, and the probe rows of a skewed anchor are spread
    across tasks. Each task reduces its matches to a spanning forest to avoid shuffling the pairs.
    """
    code = AnchorCode(max_distance)
    home_anchors_df = code.anchors(fingerprints_df, home_only=True)
    numbered_df = with_running_total(
        home_anchors_df, ["anchor"], ["fingerprint"], F.lit(1), "number"
    )
    tiles_df = materialize(
        numbered_df.groupBy(
            "anchor", integer_divide(F.col("number") - 1, tile_size).alias("tile")
        ).agg(F.collect_list("fingerprint").alias("residents"))
    )

    def is_match(candidate: Column) -> Column:
        probe = F.col("fingerprint")
        return (candidate < probe) & (
            F.bit_count(candidate.bitwiseXOR(probe)) <= max_distance
        )

    # Force a sort-merge join: the planner cannot estimate explode sizes and would broadcast probes.
    probes_df = code.anchors(fingerprints_df, home_only=False)
    candidates_df = skew_join(probes_df, tiles_df, ["anchor"], strategy="merge")
    matches_df = candidates_df.select(
        "fingerprint", F.filter("residents", is_match).alias("close")
    )
    return matches_df.filter(F.size("close") > 0).mapInArrow(
        _spanning_forest, "a long, b long"
    )


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest one in its connected component within the batch."""
    for batch in batches:
        probes = np.repeat(batch["fingerprint"], batch["close"].value_lengths())
        endpoints = np.concatenate([probes, batch["close"].flatten()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        src, dst = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (src != dst).any():
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
            src, dst = root[src], root[dst]
        yield pa.record_batch({"a": nodes[root], "b": nodes}).filter(
            nodes[root] != nodes
        )
