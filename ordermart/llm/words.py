"""Split a batch of texts into words and hash them, working directly on the UTF-8 bytes."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.arrays import counts_to_offsets, parent_indices, concat_ranges

# Word patterns. Both exclude only ASCII, so they match the same words on bytes and on characters.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes along the last axis."""
    n_windows = max(hashes.shape[-1] - length + 1, 0)
    combined = hashes[..., :n_windows].copy()
    for offset in range(1, length):
        combined *= _GOLDEN_GAMMA
        combined += hashes[..., offset : offset + n_windows]
    return mix64(combined).view(np.int64)


def concat_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the texts concatenated with ``terminator`` after each, plus offsets. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(texts).to_numpy() + len(terminator)
    return terminator.join([*texts.to_pylist(), b""]), counts_to_offsets(sizes)


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the whole batch."""

    def __init__(self, texts: pa.Array, pattern: str, lower: bool = True):
        data, self._text_starts = concat_utf8(texts, b" ")
        # Pad the buffer so an 8-byte read is safe at any offset.
        self._data = (data.lower() if lower else data) + b" " * 8
        is_word_char = re.compile(pattern).match
        table = bytes(bool(is_word_char(chr(byte))) for byte in range(256))
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(table), bool), prepend=False)
        )
        self._starts = edges[::2].copy()
        self._sizes = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sizes = self._sizes
        hashes = self._block_hashes(self._starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            n_blocks = (sizes[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_blocks)
            offsets = 8 * concat_ranges(1, n_blocks)
            tail_hashes = self._block_hashes(
                self._starts[word_indices] + offsets, sizes[word_indices] - offsets
            )
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(tail_hashes, counts_to_offsets(n_blocks)[:-1])
            )
        return hashes

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and ``size``-byte prefix hashes of words at least that long (size <= 8)."""
        word_indices = np.flatnonzero(self._sizes >= size)
        # Mix again so a stem hashes differently from a whole word with the same bytes.
        return word_indices, mix64(
            self._block_hashes(self._starts[word_indices], np.array([size]))
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the ``length``-word n-gram at each start as bytes, with a space after each word."""
        word_indices = (starts[:, None] + np.arange(length)).ravel()
        sizes = self._sizes[word_indices] + 1
        data = np.frombuffer(self._data, np.uint8)[
            concat_ranges(self._starts[word_indices], sizes)
        ]
        offsets = counts_to_offsets(sizes)
        data[offsets[1:] - 1] = ord(" ")
        buffers = [None, pa.py_buffer(offsets[::length].copy()), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    def char_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[starts, ends)`` to character offsets within their texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) & 0xC0 == 0x80
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(self._text_starts[self.text_of[starts]])
        byte_ends = self._starts[ends - 1] + self._sizes[ends - 1]
        return (
            to_char_offsets(self._starts[starts]) - text_starts,
            to_char_offsets(byte_ends) - text_starts,
        )

    def _block_hashes(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(block + bytes_left.astype(np.uint64) * _GOLDEN_GAMMA)
