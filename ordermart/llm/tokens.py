"""Convert texts to token ids with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermart.errors import ConfigurationError
from ordermart.llm.arrays import counts_to_offsets, concat_ranges
from ordermart.llm.words import concat_utf8

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 64
_BYTE_LEVEL_SPACE = "Ġ"


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Byte-level BPE never merges across a space before a word, or from a letter into punctuation.
# UTF-8 lead bytes that can start a non-ASCII whitespace character are excluded.
_STARTS_WORD = _byte_class(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")
_LETTER = _byte_class(rb"[A-Za-z]")
_ENDS_WORD = _byte_class(rb"[.,;:!?\n]")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the byte-level BPE in TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR.")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_words = _is_plain_byte_level(json.loads(tokenizer_json))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = concat_utf8(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words and data:
            is_boundary[:-1] = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            self._remembered.get(word) or self._encode_word(word)
            for word in distinct_words
        ]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        indices = words.indices.to_numpy()
        counts = sizes[indices]
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(counts_to_offsets(sizes)[indices], counts)
        ]
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_word(self, word: bytes) -> bytes:
        if self._by_words and word.removeprefix(b" ").isalpha():
            # ASCII letters can skip the pre-tokenizer, which costs as much as the BPE merges.
            tokens = self._model.tokenize(word.decode().replace(" ", _BYTE_LEVEL_SPACE))
            ids = [token.id for token in tokens]
        else:
            text = word.decode(errors="replace")
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if (
            len(word) <= _MAX_CACHED_WORD_BYTES
            and len(self._remembered) < _MAX_CACHED_WORDS
        ):
            self._remembered[word] = packed
        return packed


def _word_starts(data: bytes) -> np.ndarray:
    def match_bytes(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    starts = np.zeros(len(data), bool)
    starts[:-1] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & match_bytes(
        _STARTS_WORD
    )[1:]
    starts[1:] |= match_bytes(_LETTER)[:-1] & match_bytes(_ENDS_WORD)[1:]
    return starts


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether words can be encoded independently. If not, texts are encoded whole."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )
