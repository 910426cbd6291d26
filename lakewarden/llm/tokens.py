"""Batch tokenization within a task, using the ``tokenizers`` package.

A byte-level BPE tokenizer never merges across certain boundaries, so texts are split at those
boundaries and each distinct word is tokenized once. The token ids are identical to those from
encoding the full texts. Other tokenizer types encode the full texts without splitting.
"""

import json
import os
import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_MOST_REMEMBERED_WORDS = 1_000_000
# Words the byte-level pre-tokenizer never splits: Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer definition in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def _byte_alphabet() -> str:
    """Return the byte-to-character mapping of a byte-level vocabulary, indexed by byte value."""
    unprintable = [*range(33), *range(127, 161), 173]
    return "".join(
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    )


def _word_starts(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, that are always token boundaries."""
    codes = np.frombuffer(b"  " + data + b"\0", np.uint8)
    prev2 = codes[:-2]
    prev = codes[1:-1]
    current = codes[2:]
    # No character from U+00C0 to U+07FF is whitespace.
    after_non_space = ((prev > 32) & (prev < 127)) | ((prev2 > 0xC2) & (prev2 < 0xE0))
    after_letter = ((prev | 32) >= ord("a")) & ((prev | 32) <= ord("z"))
    at_space = (current == ord(" ")) | (current == ord("\n"))
    at_punctuation = (current == ord(".")) | (current == ord(","))
    return (after_non_space & at_space) | (after_letter & at_punctuation)


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(re.fullmatch(r"<[\w|/]+>", token["content"]) for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


class TextEncoder:
    """Encodes texts without adding special tokens, using a bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _supports_word_splitting(json.loads(tokenizer_json))
        self._merge = self._tokenizer.model.tokenize
        self._alphabet = _byte_alphabet()
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text as a uint32 array."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        starts = _word_starts(data) if self._cuts else np.zeros(len(data) + 1, bool)
        starts[text_offsets] = True
        starts = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        encoded = self._look_up(
            pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        )

        _, offsets, values = encoded.buffers()
        token_offsets = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(starts, text_offsets)] // 4
        )
        ids = np.frombuffer(values, np.uint32, token_offsets[-1])
        return [ids[start:end] for start, end in zip(token_offsets, token_offsets[1:])]

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = min(len(self._words), _MOST_REMEMBERED_WORDS)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        dict_array = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        new_ids = map(
            self._encode_word,
            dict_array.dictionary[num_cached:].to_numpy(zero_copy_only=False),
        )
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], pa.array(new_ids, pa.large_binary())]
        )
        self._words = dict_array.dictionary
        return self._ids.take(dict_array.indices[num_cached:])

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._cuts and _PLAIN_WORD_PATTERN.fullmatch(text):
            tokens = self._merge(word.decode("latin-1").translate(self._alphabet))
            return array("I", [token.id for token in tokens]).tobytes()
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
