"""Wu-Manber search for many equal-length patterns, over word ids instead of characters (Wu and Manber, 1994)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from appvitals.llm.hashing import hash_rows, mix64

# The scan is vectorized with one cursor per segment of this many words.
_SEGMENT_LENGTH = 128
_MAX_SHIFT = 127
_SIGNATURE_BITS = 5


@dataclass(frozen=True)
class PatternTable:
    """Distinct patterns, bucketed by the hash of their last block.

    ``shifts`` maps the hash of a window's last block to how far the window can advance without skipping a match.
    Bucket ``h`` is ``patterns[buckets[h]:buckets[h + 1]]``; ``order`` holds the patterns' original row indices.
    """

    patterns: np.ndarray
    order: np.ndarray
    shifts: np.ndarray
    buckets: np.ndarray
    block: int

    @classmethod
    def build(cls, patterns: np.ndarray) -> "PatternTable":
        """Build the table from a matrix of unsigned word ids with one pattern per row."""
        pattern_count, length = patterns.shape
        block_size = _block_size(length)
        table_size = hash_table_size(pattern_count)
        shifts = np.full(
            table_size, length - block_size + 1, np.min_scalar_type(length)
        )
        for end in range(block_size, length + 1):
            slots = _hash_to_slots(patterns[:, end - block_size : end], table_size)
            shifts[slots] = length - end
        order = np.argsort(slots, kind="stable").astype(np.int32)
        buckets = np.searchsorted(slots[order], np.arange(table_size + 1)).astype(
            np.int32
        )
        return cls(patterns[order], order, shifts, buckets, block_size)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row index of every match in ``words``, including overlapping ones."""
        starts = [np.empty(0, np.int64)]
        pattern_indices = [np.empty(0, np.int32)]
        if len(words) >= self.patterns.shape[1]:
            windows = sliding_window_view(words, self.patterns.shape[1])
            candidates = _find_candidate_windows(
                windows[:, -self.block :],
                lambda blocks: self.shifts[_hash_to_slots(blocks, len(self.shifts))],
            )
            slots = _hash_to_slots(windows[candidates, -self.block :], len(self.shifts))
            cursors = self.buckets[slots]
            bucket_ends = self.buckets[slots + 1]
            while len(candidates):
                is_match = words[candidates] == self.patterns[cursors, 0]
                is_match[is_match] = (
                    windows[candidates[is_match]] == self.patterns[cursors[is_match]]
                ).all(axis=1)
                starts.append(candidates[is_match])
                pattern_indices.append(self.order[cursors[is_match]])
                is_active = ~is_match & (cursors + 1 < bucket_ends)
                candidates = candidates[is_active]
                cursors = cursors[is_active] + 1
                bucket_ends = bucket_ends[is_active]
        return np.concatenate(starts), np.concatenate(pattern_indices)


@dataclass(frozen=True)
class Screen:
    """A prefilter for pattern sets too large to hold in memory: a shift table plus Bloom-filter-style signatures.

    It has no false negatives and few false positives. Its size is fixed and it accepts patterns of any length. Two
    screens can be merged slot by slot by taking the minimum shift and the bitwise OR of the signatures.
    """

    shifts: np.ndarray
    signatures: np.ndarray

    @classmethod
    def blank(cls, size: int) -> "Screen":
        """Create an empty screen. ``size`` must be a power of two."""
        return cls(np.full(size, _MAX_SHIFT, np.int8), np.zeros(size, np.int64))

    def add(self, words: np.ndarray, starts: np.ndarray, length: int) -> None:
        """Add the patterns of ``length`` words that begin at ``starts``."""
        block_size = _block_size(length)
        slots = self._block_slots(sliding_window_view(words, block_size), length)
        for offset in range(length - block_size + 1):
            pattern_slots = slots[starts + offset]
            self.shifts[pattern_slots] = np.minimum(
                self.shifts[pattern_slots],
                min(length - block_size - offset, _MAX_SHIFT),
            )
        np.bitwise_or.at(
            self.signatures, *self._signed(sliding_window_view(words, length)[starts])
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty slots with their shifts and signatures."""
        slots = np.flatnonzero((self.shifts < _MAX_SHIFT) | (self.signatures != 0))
        return slots, self.shifts[slots], self.signatures[slots]

    def candidates(self, words: np.ndarray, length: int) -> np.ndarray:
        """Return the sorted start positions of the windows of ``length`` words that may match a pattern."""
        if len(words) < length:
            return np.empty(0, np.int64)
        windows = sliding_window_view(words, length)
        block_size = _block_size(length)

        def get_shifts(blocks: np.ndarray) -> np.ndarray:
            return np.minimum(
                self.shifts[self._block_slots(blocks, length)],
                min(length - block_size + 1, _MAX_SHIFT),
            )

        starts = _find_candidate_windows(windows[:, -block_size:], get_shifts)
        slots, bits = self._signed(windows[starts])
        return np.sort(starts[self.signatures[slots] & bits == bits])

    def _block_slots(self, blocks: np.ndarray, length: int) -> np.ndarray:
        return (_hash_to_slots(blocks, len(self.shifts)) + length) % len(self.shifts)

    def _signed(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(hash_rows(windows)).view(np.int64)
        bits = np.bitwise_or.reduce(
            [1 << (hashes >> 6 * n & 63) for n in range(_SIGNATURE_BITS)]
        )
        return (hashes >> 6 * _SIGNATURE_BITS) % len(self.signatures), bits


def hash_table_size(pattern_count: int) -> int:
    """Return a table size that keeps collisions rare for ``pattern_count`` patterns."""
    return 1 << max(16, pattern_count.bit_length() + 2)


def _block_size(length: int) -> int:
    return min(3, (length + 1) // 2)


def _find_candidate_windows(
    last_blocks: np.ndarray, get_shifts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the start positions of the windows that the shift table cannot skip."""
    cursors = np.arange(0, len(last_blocks), _SEGMENT_LENGTH)
    segment_ends = np.minimum(cursors + _SEGMENT_LENGTH, len(last_blocks))
    candidates = []
    while len(cursors):
        shifts = get_shifts(last_blocks[cursors])
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < segment_ends
        cursors = cursors[is_active]
        segment_ends = segment_ends[is_active]
    return np.concatenate(candidates)


def _hash_to_slots(blocks: np.ndarray, table_size: int) -> np.ndarray:
    return (hash_rows(blocks) >> np.uint64(65 - table_size.bit_length())).astype(
        np.int64
    )
