"""Word shingle sets encoded as sorted 63-bit keys, in a global order that puts rare shingles first.

From the most significant bit down, a key packs the shingle's corpus frequency level, its inverted length (among
shingles not known to be frequent, long ones are rarer), and a 54-bit hash. Any order gives the same
join result, but a good one keeps frequent shingles out of the sets' prefixes.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.llm.batches import byte_lengths, lengths_to_offsets, split_words

LEVEL_SHIFT, MAX_LEVEL = 59, 15
_SHORTNESS_SHIFT, _MAX_SHORTNESS = 54, 31
# The 64-bit golden ratio, an odd multiplier that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as level-0 keys, with A-Z lowercased.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.rows, minlength=len(texts))
    # Pad each text with `width` zeros so that no sliding window crosses into the next text.
    positions = np.arange(len(words.rows)) + width * words.rows
    starts = lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_bytes = np.zeros(starts[-1] + width, np.int32)
    word_hashes[positions], word_bytes[positions] = (
        words.hashes()[words.codes],
        byte_lengths(words.distinct)[words.codes],
    )
    hashes = np.zeros(starts[-1], np.uint64)
    lengths = np.zeros(starts[-1], np.int32)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes += word_hashes[offset : offset - width]
        hashes *= _HASH_MULTIPLIER
        lengths += word_bytes[offset : offset - width]
    shortness = np.maximum(_MAX_SHORTNESS - 2 * lengths // width, 0).astype(np.int64)
    keys = shortness << _SHORTNESS_SHIFT | (hashes >> (64 - _SHORTNESS_SHIFT)).view(
        np.int64
    )
    ends = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(keys[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=False)
    ]


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    is_first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    return keys[is_first]


class GlobalOrder(NamedTuple):
    """The level-0 keys of the frequent shingles in ascending order, and their frequency levels."""

    frequent: np.ndarray
    levels: np.ndarray

    def apply(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        """Add frequency levels to the keys and re-sort each set so that its frequent shingles come last."""
        if not len(self.frequent):
            return sets
        keys = np.concatenate(sets)
        indices = np.minimum(self.frequent.searchsorted(keys), len(self.frequent) - 1)
        is_frequent = self.frequent[indices] == keys
        keys[is_frequent] |= (
            self.levels[indices[is_frequent]].astype(np.int64) << LEVEL_SHIFT
        )
        return [
            np.sort(keys[start:end])
            for start, end in pairwise(lengths_to_offsets([*map(len, sets)]).tolist())
        ]
