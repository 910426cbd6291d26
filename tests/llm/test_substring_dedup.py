"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from lakewarden.llm.suffix_sort import split_into_runs, find_tied_suffixes
from tests.llm.corpora import generate_text


def reference_substring_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for data, doc_hashes in zip(encoded, window_hashes):
        duplicate_mask = bytearray(len(data))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + window_size] = b"x" * window_size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 17])
def test_radix_sort_ties_match_duplicate_windows(depth):
    data = bytes(random.Random(depth).choices(b"\x00\x00\x00\xff", k=2_000))
    starts = np.arange(len(data) - depth + 1)
    counts = Counter(data[start : start + depth] for start in starts)
    tied_starts = find_tied_suffixes(data, starts, np.zeros_like(starts), depth)
    assert sorted(tied_starts) == [
        start for start in starts if counts[data[start : start + depth]] > 1
    ]


def test_prose_and_periodic_text_split_into_few_runs():
    for text in (generate_text(1, 20_000), "a" * 100_000, "ha ha " * 20_000):
        assert len(split_into_runs(text.encode(), 400)[0]) < len(text) / 100
