"""Suffix array search for long repeated sequences in the concatenated token streams of a set of pages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from appvitals.llm.hashing import hash_rows
from appvitals.llm.tasks import group_start_mask


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Also returns each suffix's 1-based interval id: suffixes in the same interval share a prefix of at least
    ``depth`` tokens. Every longer repeat is a chain of such prefixes, so sorting deeper would find nothing more.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(0, len(keys) - step)] += ranks[step:]
        order = np.argsort(keys)
        intervals = np.cumsum(group_start_mask(keys[order]))
        prefix_length += step
        if prefix_length >= depth:
            return order, intervals
        ranks[order] = intervals


@dataclass(frozen=True)
class TokenStream:
    """The concatenated words of the blocks in a set of pages. A *phrase* is ``width`` tokens within one block.

    Shorter blocks are padded with empty tokens so that each forms a single phrase. The ids in ``tokens`` are local
    to this stream, but phrase hashes are comparable across streams.
    """

    width: int
    tokens: np.ndarray
    token_hashes: np.ndarray
    block_bounds: np.ndarray
    page_of: np.ndarray
    starts_phrase: np.ndarray

    @classmethod
    def of(cls, pages: list[list[str]], width: int) -> "TokenStream":
        """Build a stream from each page's block texts. Words must be separated by single spaces."""
        padded = [
            text + " " * (width - 1 - text.count(" "))
            for texts in pages
            for text in texts
        ]
        words = pc.split_pattern(pa.array(padded, pa.string()), " ")
        encoded = words.flatten().dictionary_encode()
        offsets = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.cast("binary").to_numpy(False)),
            np.uint64,
        )
        page_indices = np.repeat(
            np.repeat(np.arange(len(pages)), list(map(len, pages))), np.diff(offsets)
        )
        starts_phrase = np.ones(len(encoded), bool)
        starts_phrase[offsets[1:, None] - np.arange(1, width)] = False
        return cls(
            width,
            encoded.indices.to_numpy(),
            hashes,
            offsets,
            page_indices,
            starts_phrase,
        )

    def repeats(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of the phrases that occur on at least ``min_pages`` distinct pages."""
        order, intervals = build_suffix_array(self.tokens, self.width)
        is_candidate = self.starts_phrase[order] & (
            np.bincount(intervals)[intervals] >= min_pages
        )
        order = order[is_candidate]
        intervals = intervals[is_candidate]
        page_counts = self._count_pages(intervals, order)[intervals]
        selected = (page_counts >= min_pages) & group_start_mask(intervals)
        return (
            hash_rows(
                self.token_hashes[
                    self.tokens[order[selected, None] + np.arange(self.width)]
                ]
            ),
            page_counts[selected],
        )

    def pages_with(self, phrase_hashes: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each phrase."""
        starts, phrase_indices = self._occurrences(phrase_hashes)
        return self._count_pages(phrase_indices, starts, len(phrase_hashes))

    def spread(self, phrase_hashes: np.ndarray, page_counts: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum page count of the given phrases that cover it, or 0 if none does."""
        starts, phrase_indices = self._occurrences(phrase_hashes)
        max_counts = np.zeros(len(self.tokens), np.int64)
        for offset in range(self.width):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], page_counts[phrase_indices]
            )
        return max_counts

    def _occurrences(self, phrase_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.tokens):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        window_hashes = hash_rows(
            sliding_window_view(self.token_hashes[self.tokens], self.width)
        )
        phrase_indices = (
            pc.index_in(pa.array(window_hashes), pa.array(phrase_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        starts = np.flatnonzero(
            (phrase_indices >= 0) & self.starts_phrase[: len(phrase_indices)]
        )
        return starts, phrase_indices[starts].astype(np.int64)

    def _count_pages(
        self, group_ids: np.ndarray, starts: np.ndarray, group_count: int = 0
    ) -> np.ndarray:
        total_pages = self.page_of.max(initial=0) + 1
        return np.bincount(
            np.unique(group_ids * total_pages + self.page_of[starts]) // total_pages,
            minlength=group_count,
        )
