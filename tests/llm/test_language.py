"""Tests for language identification against held-out documents and the kernel's definition."""

import zlib

import numpy as np
import pytest
from lakewarden.llm.language import (
    ngram_presence,
)
from tests.llm.corpora import generate_text


def get_ngram_indices(text: str) -> set[int]:
    return set(np.flatnonzero(ngram_presence(text, 4)))


def test_ngram_hash_collisions_are_rare():
    padded = f" {generate_text(1, 600).lower()} "
    ngrams = {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    }
    assert (
        0.99 * len(ngrams)
        <= len(get_ngram_indices(generate_text(1, 600)))
        <= len(ngrams)
    )


def test_ngram_presence_does_not_truncate_long_text():
    text = generate_text(1, 60_000)
    assert (ngram_presence(f"{text} ÿü", 4) & ~ngram_presence(text, 4)).sum() >= 6
