"""Helpers for the work inside a task, on whole Arrow batches rather than on single rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MEBIBYTE = 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in even slices with about ``max_bytes`` of ``column`` at most. No row is cut."""
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in iter_slice_bounds(batch[column], max_bytes)
        )


def iter_slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts that hold about ``max_bytes`` at most.

    After each run, Arrow gives its freed memory back; a worker would otherwise keep it while it is idle.
    """
    ends = np.cumsum(byte_lengths(texts) + 1)
    if len(ends):
        marks = np.linspace(0, ends[-1], ends[-1] // max_bytes + 2)
        for run in pairwise(np.unique(np.searchsorted(ends, marks, "right")).tolist()):
            yield run
            pa.default_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of the runs starts when they are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of bytes between the offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The words of some texts in reading order: word ``i`` is ``distinct[codes[i]]``, in text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same on every machine."""
        spelled = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
        )

    def respelled(self, spellings: pa.Array) -> "Words":
        """The same words with each distinct one replaced; those that become equal are merged."""
        merged = spellings.dictionary_encode()
        return Words(
            merged.dictionary, merged.indices.to_numpy()[self.codes], self.rows
        )


def split_words(texts: pa.Array, any_space: bool = False) -> Words:
    """Cut the texts at ASCII white space, or with ``any_space`` at all of Unicode's."""
    pieces = (
        pc.utf8_split_whitespace(texts)
        if any_space
        else pc.ascii_split_whitespace(texts)
    )
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.list_value_length(pieces).to_numpy()
    )
    is_word = (byte_lengths(coded.dictionary) > 0)[codes]
    return Words(coded.dictionary, codes[is_word], rows[is_word])
