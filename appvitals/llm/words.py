"""Word splitting and sliding windows for matching documents against benchmark items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_WORD_TRANSLATION_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalnum() else 0x20 for code in range(256)
).lower()


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into one flat array of words, and return it with the offsets that delimit each text."""
    normalized = pa.array(
        [text.translate(_WORD_TRANSLATION_TABLE).strip() or None for text in texts],
        pa.binary(),
    )
    words = pc.ascii_split_whitespace(normalized.view(pa.string()))
    return words.flatten(), np.append(
        0, np.cumsum(words.value_lengths().fill_null(0).to_numpy())
    )


def word_to_text_index(offsets: np.ndarray, word_positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each word position."""
    return np.searchsorted(offsets, word_positions, side="right") - 1


def item_windows(
    offsets: np.ndarray, window_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with its start positions. An item shorter than ``window_words`` forms one window."""
    item_lengths = np.diff(offsets)
    window_lengths = np.repeat(np.minimum(item_lengths, window_words), item_lengths)
    in_bounds = np.arange(len(window_lengths)) + window_lengths <= np.repeat(
        offsets[1:], item_lengths
    )
    for length in np.unique(window_lengths).tolist():
        yield length, np.flatnonzero(in_bounds & (window_lengths == length))
