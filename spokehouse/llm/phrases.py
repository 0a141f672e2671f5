"""Prefix-free parsing of bytes, and suffix sorting based on the resulting dictionary and parse.

A *trigger* is a fixed-length string whose minimum rolling hash is its first or its last. This
depends only on the string, so identical text has identical triggers. The length is chosen so that
every *window*, a string of the minimum repeat length, contains one. A *phrase* runs from one
trigger through the next. No phrase suffix that spans a trigger is a prefix of another. Therefore
the suffixes of the text sort by the phrase suffix they start with, and then by the remaining suffix
of the *parse*, the sequence of phrases.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from spokehouse.llm.tasks import split_bytes, flatten_bytes

_GRAM_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class PhraseParser:
    """Prefix-free parser for windows of ``window`` bytes."""

    window: int

    @property
    def _gram(self) -> int:
        return min(_GRAM_BYTES, self.window)

    @property
    def trigger(self) -> int:
        """The maximum trigger length at which a window's minimizer always starts or ends a trigger inside it."""
        return (self.window + self._gram) // 2

    @property
    def max_lead(self) -> int:
        """The maximum number of bytes that can precede a trigger in a window."""
        return self.window - self.trigger

    def _grams(self, data: np.ndarray) -> np.ndarray:
        """Encode the n-gram at each byte offset as a base-256 integer."""
        padded = np.append(data, np.zeros(_GRAM_BYTES, np.uint8))
        return np.ndarray(len(data), "<u8", padded, strides=(1,)) << np.uint64(
            8 * (_GRAM_BYTES - self._gram)
        )

    def triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position in ``data``, text index and hash of each trigger contained in a single text."""
        ngrams = self._grams(data)
        span = self.trigger - self._gram
        hashes = ((ngrams ^ _MULTIPLIER) * _MULTIPLIER >> np.uint64(32)).astype(
            np.uint32
        )
        min_hashes = _sliding_minimum(hashes, span + 1)
        positions = np.flatnonzero(
            (hashes[: len(min_hashes)] == min_hashes) | (hashes[span:] == min_hashes)
        )
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + self.trigger <= offsets[text_indices + 1]
        positions = positions[in_bounds]
        keys = np.zeros(in_bounds.sum(), np.uint64)
        for ngram_offset in [*range(0, span, self._gram), span]:
            keys = (keys ^ ngrams[positions + ngram_offset]) * _MULTIPLIER
            keys ^= keys >> np.uint64(29)
        return positions, text_indices[in_bounds], keys.view(np.int64)

    def parse_suffix_order(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort texts by the dictionary ranks of their phrases, starting at each text's first trigger.

        Returns the sorted text indices and the positions of those triggers.
        """
        positions, text_indices, _ = self.triggers(data, offsets)
        is_last = np.diff(text_indices, append=-1) != 0
        ends = np.where(
            is_last, offsets[text_indices + 1], np.roll(positions, -1) + self.trigger
        )
        content = data.tobytes()
        phrases = pa.array(
            [
                content[start:end]
                for start, end in zip(positions.tolist(), ends.tolist())
            ]
        )
        parse = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(">u4")
        parse_offsets = np.searchsorted(positions, offsets)
        order = (
            pc.sort_indices(split_bytes(parse.view(np.uint32), parse_offsets))
            .to_numpy()
            .astype(np.int64)
        )
        return order, positions[parse_offsets[order]]

    def _common_prefixes(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each string's longest common prefix (LCP) length with its predecessor, capped at ``window``."""
        strings = sliding_window_view(
            np.append(data, np.zeros(self.window, np.uint8)), self.window
        )[starts]
        mismatches = strings[1:] != strings[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.window)
        return np.append(0, np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1])))

    def unmatched_windows(self, contexts: pa.Array) -> np.ndarray:
        """Return a mask, by context and start offset, of the windows that occur only once across ``contexts``.

        A context is a phrase suffix followed by enough of the parse to cover its last window.
        Phrase suffixes are ranked in order of increasing length, each by its first byte and the rank
        of its remainder. Starting from parse suffix order, a stable sort by that rank gives the
        suffix order of the text, in which identical windows are adjacent.
        """
        data, offsets = flatten_bytes(contexts)
        order, triggers = self.parse_suffix_order(data, offsets)
        lead_lengths = triggers - offsets[order]
        tail_lengths = offsets[order + 1] - triggers
        lcp = self._common_prefixes(data, triggers, tail_lengths)

        unmatched = np.zeros((len(order), self.max_lead + 1), bool)
        rows = np.arange(len(order))
        ranks = np.cumsum(lcp < self.trigger)
        for lead in range(lead_lengths.max() + 1):
            if lead:
                rows, ranks = (
                    rows[lead_lengths[rows] >= lead],
                    ranks[lead_lengths[rows] >= lead],
                )
                ranks = np.unique(
                    data[triggers[rows] - lead].astype(np.int64) << 32 | ranks,
                    return_inverse=True,
                )[1]
            rank_order = np.argsort(ranks, kind="stable")
            suffixes = rows[rank_order]
            tail_ranks = np.cumsum(lcp < self.window - lead)
            matches = (np.diff(ranks[rank_order]) == 0) & (
                np.diff(tail_ranks[suffixes]) == 0
            )
            is_unique = ~np.append(matches, False) & ~np.append(False, matches)
            unique_rows = suffixes[
                is_unique & (lead + tail_lengths[suffixes] >= self.window)
            ]
            unmatched[order[unique_rows], lead_lengths[unique_rows] - lead] = True
        return unmatched
