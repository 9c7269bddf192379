"""Simple-8b encoding (Anh and Moffat, 2010): pack as many equal-width integers as possible into each 64-bit word.

The top 4 bits of a word are its selector, which defines the layout of the 60-bit payload. The first value occupies the
least significant bits. Selector 0 is an escape for values wider than 60 bits: it stores the high bits that do not fit
in the next word. Values are encoded in unpadded blocks that each start a new word, so blocks decode independently.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets

# Values per word and bits per value, for selectors 0 to 15.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
WIDTHS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0], np.uint64)

_PAYLOAD_BITS = 60
_ESCAPE = 0


def encode(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers in blocks split at `block_offsets`. Return the words and the blocks' word offsets."""
    values = values.astype(np.uint64)
    starts, selectors = _choose_words(_find_densest_selectors(values), block_offsets)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts, mask = _layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            (values[starts[word_indices] + slots] & mask) << shifts, axis=0
        )
    high_bits = values[starts] >> _PAYLOAD_BITS
    escape_indices = np.flatnonzero(high_bits)
    words = np.insert(words, escape_indices, high_bits[escape_indices])
    starts = np.insert(starts, escape_indices, starts[escape_indices])
    return words.astype("<u8", copy=False), np.searchsorted(starts, block_offsets)


def decode(
    words: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode complete blocks, vectorized per selector. Return the values and the blocks' value offsets."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts, mask = _layout(selector)
        values[starts[word_indices] + slots] = (words[word_indices] >> shifts) & mask
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values, starts[word_offsets]


def _layout(selector: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Return a selector's slot indices and bit shifts as column vectors, and the bit mask for one value."""
    slots = np.arange(COUNTS[selector])[:, None]
    return (
        slots,
        slots.astype(np.uint64) * WIDTHS[selector],
        (1 << WIDTHS[selector]) - 1,
    )


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each start position. All lower selectors also fit."""
    densest_selectors = np.ones(len(values), np.uint8)
    for count, width in zip(COUNTS[2:], WIDTHS[2:], strict=True):
        fits, window_size = values < (1 << width), 1
        while window_size < count:
            step = min(window_size, count - window_size)
            fits = fits[:-step] & fits[step:]
            window_size = window_size + step
        if not fits.any():
            break
        densest_selectors[: len(fits)] += fits
    return densest_selectors


def _choose_words(
    densest_selectors: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, using a greedy scan vectorized across blocks."""
    max_selector_by_count = (
        np.searchsorted(COUNTS, np.arange(COUNTS[-1] + 1), side="right") - 1
    ).astype(np.uint8)
    selector_by_start = np.zeros(len(densest_selectors), np.uint8)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        selector_by_start[cursors] = selectors = np.minimum(
            densest_selectors[cursors],
            max_selector_by_count.take(ends - cursors, mode="clip"),
        )
        cursors = cursors + COUNTS[selectors]
    starts = np.flatnonzero(selector_by_start)
    return starts, selector_by_start[starts]
