"""What the encoders share: tokenizer files, columns of token ids, and encoding each distinct word once."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.errors import InputError
from billwright.llm.batches import texts_to_bytes, split_bytes, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SPACE = 0x20
# In UTF-8, all white space beyond ASCII starts with one of these bytes.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


def read_tokenizer(path: str | None = None) -> dict:
    """The description of a byte-level BPE tokenizer; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Its truncation and padding are switched off. A tokenizer whose tokens could reach across the space
    between two words, or that rewrites its input, is refused.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    description = json.loads(Path(path).read_text("utf-8"))
    model = description["model"]
    splitter = description["pre_tokenizer"] or {}
    unusual = [
        model["type"] != "BPE",
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True),
        description["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in description["added_tokens"]
        ),
    ]
    if any(unusual):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer.")
    return description | {"truncation": None, "padding": None}


def ids_type(packed: bool) -> str:
    """The column type of token ids: an array, or packed as little-endian unsigned 32-bit integers."""
    return "binary" if packed else "array<int>"


class TokenIds(NamedTuple):
    """The ids of several texts end to end; those of text ``i`` lie from ``offsets[i]`` to ``offsets[i + 1]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_column(cls, column: pa.Array) -> "TokenIds":
        """A null list is empty, and a null id becomes -1."""
        if pa.types.is_nested(column.type):
            lengths = pc.list_value_length(column).fill_null(0)
            return cls(
                column.flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(lengths.to_numpy()),
            )
        data, offsets = texts_to_bytes(column.fill_null(b""))
        if (offsets % 4).any():
            raise ValueError("Packed token ids take four bytes each.")
        return cls(data.view("<u4"), offsets // 4)

    def to_column(self, packed: bool = False) -> pa.Array:
        if packed:
            return split_bytes(self.ids.astype("<u4"), self.offsets * 4).cast(
                pa.binary()
            )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.ids.astype(np.int32, copy=False)
        )


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Cuts that no token crosses: between texts, and before a space that follows anything but white space."""
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (data[1:] == _SPACE) & (data[:-1] > _SPACE)
    is_cut[2:] &= data[:-1] != _TWO_BYTE_SPACE_LEAD
    for lead in _THREE_BYTE_SPACE_LEADS:
        is_cut[3:] &= data[:-2] != lead
    is_cut[text_offsets] = True
    return np.flatnonzero(is_cut)


def encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> TokenIds:
    """Encode texts by giving each distinct word, with the space before it, to ``encode_words`` once."""
    data, text_offsets = texts_to_bytes(texts)
    word_offsets = find_word_boundaries(data, text_offsets)
    words = split_bytes(data, word_offsets).dictionary_encode()
    encoded = TokenIds.from_column(
        encode_words(words.dictionary.cast(pa.large_string())).take(words.indices)
    )
    return TokenIds(
        encoded.ids, encoded.offsets[np.searchsorted(word_offsets, text_offsets)]
    )
