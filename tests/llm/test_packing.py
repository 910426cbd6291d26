"""Tests for tokenization and packing, verified by round-tripping to the tokenizer's own ids."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakewarden.llm import tokens
from lakewarden.llm.packing import pack_bins
from lakewarden.llm.tokens import TextEncoder, resolve_tokenizer_path


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    fragments = [
        *"    \n\n\t\r..,'sÉß×7港\xa0\x85\x1c\x00\u2003\u0301",
        "the",
        "<|endoftext|>",
    ]
    encoder = TextEncoder(Path(path).read_text("utf-8"))
    reference_tokenizer = Tokenizer.from_file(path)
    for batch_size in (0, 1, 2_000, 2_000):
        texts = [
            "".join(rng.choices(fragments, k=index % 25)) for index in range(batch_size)
        ]
        actual = [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


def test_dot_product_heuristic_packs_complementary_items_together():
    demands = np.array([[7, 1, 1], [7, 1, 1], [3, 1, 1], [3, 1, 3], [3, 1, 3]], float)
    assert sorted(map(sorted, pack_bins(demands, np.array([10, 4, 4.0])))) == [
        [0, 3],
        [1, 4],
        [2],
    ]
