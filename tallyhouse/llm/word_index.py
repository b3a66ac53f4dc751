"""Vectorized word lookup in a fixed vocabulary, using a static hash table with linear probing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import get_utf8_buffers

# Words up to this many bytes pack into a unique pair of integers, with the word's length in the last byte.
_MAX_PACKED_BYTES = 15
_PREFIX_MASKS = np.array(
    [(1 << 8 * min(size, 8)) - 1 for size in range(_MAX_PACKED_BYTES + 2)], np.uint64
)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class WordIndex:
    """Maps distinct ``words`` to their row indices. The few words too long to pack fall back to an Arrow lookup."""

    def __init__(self, words: pa.Array):
        low, high, is_long = _pack_words(words)
        self._long_words = words.filter(is_long)
        self._long_rows = np.append(np.flatnonzero(is_long), -1)
        # Empty slots hold -1, which indexes the sentinel row appended here.
        self._low, self._high = (np.append(half, np.uint64(0)) for half in (low, high))
        self._bits = (2 * len(words) + 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        rows = np.flatnonzero(~is_long)
        slots = self._first_slots(low[rows], high[rows])
        while len(rows):
            # On a collision the earliest row gets the slot, so ordering words by descending frequency minimizes probes.
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free][::-1]] = rows[is_free][::-1]
            is_pending = self._slots[slots] != rows
            rows = rows[is_pending]
            slots = (slots[is_pending] + 1) % len(self._slots)

    def rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the row index of each word, or -1 if it is not found."""
        low, high, is_long = _pack_words(words)

        def is_collision(
            rows: np.ndarray, query_indices: np.ndarray | slice
        ) -> np.ndarray:
            return (rows >= 0) & (
                (self._low.take(rows) != low[query_indices])
                | (self._high.take(rows) != high[query_indices])
            )

        slots = self._first_slots(low, high)
        rows = self._slots.take(slots)
        pending = np.flatnonzero(is_collision(rows, slice(None)))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            rows[pending] = self._slots.take(slots[pending])
            pending = pending[is_collision(rows[pending], pending)]
        if len(long_indices := np.flatnonzero(is_long)):
            matches = pc.index_in(words.take(long_indices), value_set=self._long_words)
            rows[long_indices] = self._long_rows.take(matches.fill_null(-1).to_numpy())
        return rows

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (
            ((low ^ high * _HASH_MULTIPLIERS[0]) * _HASH_MULTIPLIERS[1])
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word into low and high 64-bit integers, and flag the words that are too long to fit."""
    data, offsets = get_utf8_buffers(words)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _MAX_PACKED_BYTES + 1)
    low = windows[starts] & _PREFIX_MASKS.take(sizes)
    high = sizes.view(np.uint64) << 56
    overflow_indices = np.flatnonzero(sizes > 8)
    high[overflow_indices] |= windows[
        starts[overflow_indices] + 8
    ] & _PREFIX_MASKS.take(sizes[overflow_indices] - 8)
    return low, high, sizes > _MAX_PACKED_BYTES
