"""Posting list encoding and intersection for a single segment of a phrase index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from deedflow.llm import arrays

MISSING_TERM = -1

_BATCH_CELLS = 2**19
_SENTINEL_POSITION = 2**61


def build_posting_lists(terms: np.ndarray) -> pa.Array:
    """Build an encoded list of positions for each term id in the sequence."""
    keys = terms.astype(np.int64) << 32 | np.arange(len(terms))
    keys.sort()
    return encode(keys.astype(np.uint32), arrays.lengths_to_offsets(np.bincount(terms)))


def encode(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode ascending, non-empty posting lists so that they compress well."""
    deltas = positions.astype("<u4")
    deltas[1:] = np.diff(deltas)
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    return arrays.from_byte_buffers(deltas, offsets * deltas.itemsize, pa.binary())


def decode(posting_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode` into positions and list offsets."""
    data, byte_offsets = arrays.to_byte_buffers(posting_lists.combine_chunks())
    deltas = data.view("<u4")
    offsets = byte_offsets // deltas.itemsize
    prefix_sums = arrays.lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


class Segment:
    """Posting lists stored as a single sorted array of ``term << 32 | position`` keys."""

    def __init__(
        self, positions: np.ndarray, offsets: np.ndarray, text_starts: np.ndarray
    ):
        self._keys = np.concatenate(
            [
                [-_SENTINEL_POSITION],
                arrays.offsets_to_parent_indices(offsets) << 32 | positions,
                [_SENTINEL_POSITION],
            ]
        )
        self._firsts = offsets[:-1] + 1
        self._sizes = np.diff(offsets)
        self._text_starts = text_starts

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self._text_starts, positions, "right") - 1

    def passages(
        self,
        item_terms: np.ndarray,
        item_starts: np.ndarray,
        window: int | None,
        slop: int,
    ) -> np.ndarray:
        """Find each item's phrase matches and merge overlapping ones into passages.

        Returns one column per passage, with four rows: item index, start, end and exact-match flag.
        """
        match_batches = [np.zeros((4, 0), np.int64)]
        for item_idx, phrases in _batch_phrases(item_terms, item_starts, window):
            for chunk in arrays.chunk_by_weight(
                self._sizes[phrases].min(axis=1), _BATCH_CELLS
            ):
                phrase_idx, start, end = self._matches(phrases[chunk], slop)
                is_exact = end - start == phrases.shape[1]
                match_batches.append(
                    _merge_matches(
                        np.stack([item_idx[chunk][phrase_idx], start, end, is_exact])
                    )
                )
        return _merge_matches(np.hstack(match_batches))

    def _matches(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return the phrase index, start and end of every minimal match. May contain duplicates."""
        phrase_length = phrases.shape[1]
        phrase_idx, anchor_offset, start = self._intersect(phrases, slop)
        # Scan backward from the rarest term to the first, forward to the last, then backward again,
        # always taking the nearest occurrence. This yields a minimal matching interval.
        for term_offset in reversed(range(phrase_length - 1)):
            start = np.where(
                term_offset < anchor_offset,
                self._before(phrases[phrase_idx, term_offset], start),
                start,
            )
        end = start
        for term_offset in range(1, phrase_length):
            end = self._from(phrases[phrase_idx, term_offset], end + 1)
        is_complete = (start >= 0) & (end < self._text_starts[-1])
        phrase_idx = phrase_idx[is_complete]
        start = end[is_complete]
        end = end[is_complete]
        for term_offset in reversed(range(phrase_length - 1)):
            start = self._before(phrases[phrase_idx, term_offset], start)
        is_valid = (end - start < phrase_length + slop) & (
            self.text_at(start) == self.text_at(end)
        )
        return phrase_idx[is_valid], start[is_valid], end[is_valid] + 1

    def _intersect(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Find occurrences of each phrase's rarest term where all others match within ``slop``.

        Posting lists are intersected from shortest to longest, each shifted by its term's offset in
        the phrase. Returns the phrase index, the rarest term's offset, and that term's position.
        """
        rarity_order = np.argsort(self._sizes[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), self._sizes[rarest_terms])
        postings = self._keys[
            arrays.concat_ranges(self._firsts[rarest_terms], self._sizes[rarest_terms])
        ]
        phrase_start = (postings & 0xFFFFFFFF) - rarity_order[phrase_idx, 0]
        for rank in range(1, phrases.shape[1]):
            term_offset = rarity_order[phrase_idx, rank]
            expected_pos = phrase_start + term_offset
            within_slop = (
                self._from(phrases[phrase_idx, term_offset], expected_pos - slop)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[within_slop]
            phrase_start = phrase_start[within_slop]
        anchor_offset = rarity_order[phrase_idx, 0]
        return phrase_idx, anchor_offset, phrase_start + anchor_offset

    def _from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range value."""
        base = terms << 32
        next_positions = (
            self._keys[np.searchsorted(self._keys, base + positions)] - base
        )
        return np.minimum(next_positions, 2**31)

    def _before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or -1 if there is none."""
        base = terms << 32
        prev_positions = (
            self._keys[np.searchsorted(self._keys, base + positions) - 1] - base
        )
        return np.maximum(prev_positions, -1)


def _batch_phrases(
    terms: np.ndarray, item_starts: np.ndarray, window: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield item indices and phrases batched by length, skipping any with :data:`MISSING_TERM`."""
    item_lengths = np.diff(item_starts)
    phrase_lengths = np.minimum(item_lengths, window) if window else item_lengths
    for phrase_length in np.unique(phrase_lengths[phrase_lengths > 0]):
        selected_items = np.flatnonzero(phrase_lengths == phrase_length)
        counts = item_lengths[selected_items] - phrase_length + 1
        item_idx = np.repeat(selected_items, counts)
        starts = arrays.concat_ranges(item_starts[selected_items], counts)
        for chunk in arrays.chunk_by_weight(
            np.full(len(item_idx), phrase_length), _BATCH_CELLS
        ):
            phrases = terms[starts[chunk, None] + np.arange(phrase_length)]
            has_all_terms = (phrases != MISSING_TERM).all(axis=1)
            yield item_idx[chunk][has_all_terms], phrases[has_all_terms]


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    if not matches.size:
        return matches
    item_idx, start, end, is_exact = matches[:, np.lexsort((matches[1], matches[0]))]
    running_max_end = np.maximum.accumulate(item_idx << 32 | end)
    group_starts = np.flatnonzero(
        np.append(True, (item_idx << 32 | start)[1:] >= running_max_end[:-1])
    )
    group_maxima = [
        np.maximum.reduceat(values, group_starts) for values in (end, is_exact)
    ]
    return np.stack([item_idx[group_starts], start[group_starts], *group_maxima])
