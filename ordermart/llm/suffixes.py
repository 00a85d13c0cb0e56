"""Per-task sparse suffix array operations: select suffixes and extend their matches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermart.llm.arrays import run_starts
from ordermart.llm.words import WordBatch, mix64, rolling_hashes


class WindowConfig(NamedTuple):
    """Window and anchor lengths in words. The anchor is the window's minimum-hash n-gram."""

    window_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window, in words."""
        return self.window_words - self.anchor_words


class SortedSuffixes(NamedTuple):
    """Suffixes sorted within each ``group``, with their corpus position in ``rank``.

    ``right`` holds the words from the anchor onwards, and ``left`` the preceding words in reverse.
    A suffix represents the windows that start ``nearest`` to ``furthest`` words before its anchor.
    """

    group: np.ndarray
    rank: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray
    left: np.ndarray
    right: np.ndarray


def find_minimisers(words: WordBatch, config: WindowConfig) -> tuple[np.ndarray, ...]:
    """Return each anchor's word index, hash, and minimum and maximum offset within its windows.

    Anchor selection depends only on a window's words, so identical windows have the same anchor
    offset. Ties go to the leftmost hash.
    """
    hashes = rolling_hashes(words.hashes(), config.anchor_words)
    min_hashes = hashes
    min_positions = np.arange(len(hashes))
    width = 1
    while width <= config.reach:
        step = min(width, config.reach + 1 - width)
        right_is_smaller = min_hashes[step:] < min_hashes[:-step]
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        min_positions = np.where(
            right_is_smaller, min_positions[step:], min_positions[:-step]
        )
        width += step
    window_starts = words.windows(config.window_words)
    anchors = min_positions[window_starts]
    is_first = run_starts(anchors)
    offsets = anchors - window_starts
    return (
        anchors[is_first],
        hashes[anchors[is_first]],
        offsets[np.roll(is_first, -1)],
        offsets[is_first],
    )


def extract_contexts(
    words: WordBatch,
    anchors: np.ndarray,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
    config: WindowConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's left and right context as 32-bit word hashes, 0 outside its windows."""
    reach, length = config.reach, config.window_words
    hashes = np.pad(words.hashes().astype(np.uint32), (reach, length))
    before, after = np.hsplit(
        sliding_window_view(hashes, reach + length)[anchors], [reach]
    )
    left = before[:, ::-1] * (np.arange(reach) < max_offsets[:, None])
    return left, after * (np.arange(length) < length - min_offsets[:, None])


def extend_matches(
    suffixes: SortedSuffixes, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Flag, per suffix and anchor offset, whether the window is duplicated and occurred earlier.

    Suffixes that share their first n words are adjacent. A second sort does the same for those that
    share the preceding m words. A window is duplicated when both match and n + m is its length.
    """
    right_lcp = _common_prefix_lengths(suffixes.group, suffixes.right)
    left_keys = np.ascontiguousarray(suffixes.left).view(f"S{4 * config.reach}").ravel()
    left_order = np.lexsort([left_keys, suffixes.group])
    left_lcp = _common_prefix_lengths(
        suffixes.group[left_order], suffixes.left[left_order]
    )
    left_positions = np.argsort(left_order)
    corpus_order = np.argsort(suffixes.rank)

    is_duplicated, seen_before = np.zeros(
        (2, len(corpus_order), config.reach + 1), bool
    )
    for offset in range(config.reach + 1):
        active = corpus_order[
            ((suffixes.nearest <= offset) & (offset <= suffixes.furthest))[corpus_order]
        ]
        right_run_ids = np.cumsum(right_lcp < config.window_words - offset)[active]
        window_keys = (
            right_run_ids << 32 | np.cumsum(left_lcp < offset)[left_positions[active]]
        )
        order = np.argsort(window_keys, kind="stable")
        matches_previous = ~run_starts(window_keys[order])
        seen_before[active[order], offset] = matches_previous
        is_duplicated[active[order], offset] = matches_previous | np.roll(
            matches_previous, -1
        )
    return is_duplicated, seen_before


def window_hashes(
    suffixes: SortedSuffixes, selection: np.ndarray, config: WindowConfig
) -> np.ndarray:
    """Return the window hash for each selected suffix and anchor offset."""
    contexts = np.hstack([suffixes.left[selection, ::-1], suffixes.right[selection]])
    return rolling_hashes(mix64(contexts.astype(np.uint64)), config.window_words)[
        :, ::-1
    ]


def _common_prefix_lengths(group_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous; -1 at group starts."""
    matches = rows == np.roll(rows, 1, axis=0)
    lcp = np.where(matches.all(axis=1), rows.shape[1], matches.argmin(axis=1))
    return np.where(run_starts(group_ids), -1, lcp)
