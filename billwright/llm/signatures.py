"""Bit-sliced Bloom signatures of documents: one 64-bit word holds the same signature bit for 64 documents.

Such a group of documents is a *lane*. A key is in a document's signature if the document's bit is set in all the
slices that the key hashes to, so a few ANDs test a whole lane. False positives are possible; false negatives are not.

A term has one key per frequency *tier*. Tier 0 means that it occurs, and tier ``t`` that it occurs more than
``2**(t-1)`` times. The last consecutive matching tier therefore gives an upper bound of ``2**t`` on the term's count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from billwright.llm.batches import lengths_to_offsets

LANE_WIDTH = 64
# A term cannot occur more than 2**31 times in one text.
_TIERS = 32


class Lanes(NamedTuple):
    """Concatenated bit slices; those of lane ``i`` are ``words[offsets[i]:offsets[i + 1]]``."""

    words: np.ndarray
    offsets: np.ndarray


class BloomConfig(NamedTuple):
    """Bloom filter parameters. The defaults give a false positive rate of about 0.1%."""

    bits_per_key: int = 16
    probes: int = 6

    def _fractions(self, hashes: np.ndarray, tier: int) -> Iterator[np.ndarray]:
        """For each probe, yield the relative position of each key's slice within a lane, in units of 2**-32."""
        mixed = (hashes + np.uint64(tier)) * np.uint64(0x9E3779B97F4A7C15)
        fraction = (mixed >> np.uint64(32)).astype(np.uint32)
        stride = mixed.astype(np.uint32)
        for _ in range(self.probes):
            yield fraction.astype(np.int64)
            fraction = fraction * np.uint32(0x2C1B3C6D) + stride

    def sign(
        self, slots: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_lanes: int
    ) -> Lanes:
        """Build signatures from postings: term ``hashes[i]`` occurs ``counts[i]`` times in the document at ``slots[i]``.

        Slots are numbered consecutively across lanes. Each lane is sized for its document with the most keys.
        """
        lanes, bit_positions = np.divmod(slots, LANE_WIDTH)
        n_tiers = 1 + np.frexp(counts - 1)[1]
        n_keys = np.bincount(slots, n_tiers, n_lanes * LANE_WIDTH).reshape(
            -1, LANE_WIDTH
        )
        sizes = n_keys.max(axis=1, initial=1).astype(np.int64) * self.bits_per_key
        offsets = lengths_to_offsets(sizes)
        words = np.zeros(offsets[-1], np.uint64)
        bitmasks = np.uint64(1) << bit_positions.astype(np.uint64)
        for tier in range(n_tiers.max(initial=0)):
            tier_postings = np.flatnonzero(n_tiers > tier)
            starts = offsets[lanes[tier_postings]]
            spans = sizes[lanes[tier_postings]]
            tier_bitmasks = bitmasks[tier_postings]
            for fraction in self._fractions(hashes[tier_postings], tier):
                np.bitwise_or.at(
                    words, starts + (fraction * spans >> 32), tier_bitmasks
                )
        return Lanes(words, offsets)

    def tiers(
        self, lanes: Lanes, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each tier's maximum count, the indices of terms that still match, and a (terms x slots) 0/1 mask."""
        starts = lanes.offsets[:-1]
        spans = np.diff(lanes.offsets)
        term_indices = np.arange(len(hashes))
        matches = np.full((len(hashes), len(spans)), ~np.uint64(0), "<u8")
        for tier in range(_TIERS):
            for fraction in self._fractions(hashes[term_indices], tier):
                matches &= lanes.words[starts + (fraction[:, None] * spans >> 32)]
            has_match = matches.any(axis=1)
            term_indices = term_indices[has_match]
            matches = matches[has_match]
            if not len(term_indices):
                return
            yield 2**tier, term_indices, np.unpackbits(
                matches.view(np.uint8), axis=1, bitorder="little"
            )
