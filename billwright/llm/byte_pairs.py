"""Byte-pair encoding (BPE) using a pair occurrence index, and the corresponding decoding.

Each task concatenates the distinct words of its texts and indexes the positions of every mergeable
pair. It processes the indexed ranks in ascending order, merging all occurrences of a pair at once
and adding the resulting pairs to the index.
"""

import heapq
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from billwright.llm.batches import (
    MEBIBYTE,
    split_batches,
    texts_to_bytes,
    split_bytes,
    iter_slice_bounds,
    lengths_to_offsets,
)
from billwright.llm.corpus import select_ids_and_texts, broadcast_model
from billwright.llm.token_ids import TokenIds, encode_by_word, ids_type, read_tokenizer

_NO_SYMBOL = 2**31 - 1


def _build_pretokenizer_pattern() -> re.Pattern:
    """Build the byte-level pre-tokenizer regex. Merges never cross pre-token boundaries.

    The letter, number and whitespace classes depend on the Unicode version, so they are derived
    from the tokenizers library. All of them fall within the first four Unicode planes.
    """
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))

    def get_char_ranges(char_class: str) -> str:
        runs = pre_tokenizers.Split(
            Regex(f"[^{char_class}]+"), "removed"
        ).pre_tokenize_str(characters)
        return "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)

    letter, number, space = map(get_char_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def get_token_bytes(description: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by token id.

    Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
    """
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(visible_bytes)), 0x100)
    )
    vocab = description["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in description["added_tokens"]
    }
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


class MergeRules:
    """BPE merge rules ordered by rank, stored as (left, right, merged) token ids."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.by_rank = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        ranks = np.arange(len(self.by_rank))
        last_producer_rank = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(last_producer_rank, self.by_rank[:, 2], ranks)
        if (last_producer_rank[self.by_rank[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "The tokenizer's merges are not in training order: one uses the result of a later one."
            )
        keys = self._key(self.by_rank[:, 0], self.by_rank[:, 1])
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the mergeable pairs and the ranks of those pairs."""
        keys = self._key(left, right)
        indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[indices] == keys
        return is_mergeable, self._ranks[indices[is_mergeable]]


class PairIndex:
    """Index of mergeable pair positions by rank, over pre-tokens stored as linked lists of symbols."""

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, pretoken_offsets: np.ndarray
    ):
        end = len(symbols)
        self.rules = rules
        # A single shared sentinel node precedes and follows every pre-token.
        self.symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        self.before = np.arange(-1, end, dtype=np.int32)
        self.after = np.arange(1, end + 2, dtype=np.int32)
        self.before[pretoken_offsets] = self.after[pretoken_offsets - 1] = end
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, end, MEBIBYTE):
            self._list_pairs(
                np.arange(start, min(start + MEBIBYTE, end), dtype=np.int32)
            )

    def _list_pairs(self, positions: np.ndarray) -> None:
        is_mergeable, ranks = self.rules.find(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(ranks)]):
            rank = ranks.item(start)
            if rank not in self.occurrences:
                heapq.heappush(self.active_ranks, rank)
            self.occurrences.setdefault(rank, []).append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        continues_run = np.append(False, self.after[positions[:-1]] == positions[1:])
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def merge_all(self) -> np.ndarray:
        """Apply all merges, storing each resulting token at the position of its first byte."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            left, right, merged = self.rules.by_rank[rank].tolist()
            candidates = np.concatenate(self.occurrences.pop(rank))
            matches = candidates[
                (self.symbols[candidates] == left)
                & (self.symbols[self.after[candidates]] == right)
            ]
            if not len(matches):
                continue
            positions = self._without_overlaps(matches) if left == right else matches
            right_positions = self.after[positions]
            next_positions = self.after[right_positions]
            self.symbols[positions], self.symbols[right_positions] = merged, _NO_SYMBOL
            self.after[positions], self.before[next_positions] = (
                next_positions,
                positions,
            )
            self._list_pairs(np.concatenate([self.before[positions], positions]))
        return self.symbols[:-1]


class BytePairEncoder:
    """Encodes batches of texts to the same ids as the tokenizers library."""

    def __init__(self, description: dict):
        self.rules = MergeRules(description["model"])
        bytes_to_id = {
            token_bytes: token_id
            for token_id, token_bytes in enumerate(get_token_bytes(description))
        }
        self.byte_ids = np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        specials_by_length = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )
        self.piece = _build_pretokenizer_pattern()

    def _pieces(self, word: str) -> list[str]:
        if not self.special.search(word):
            return self.piece.findall(word)
        parts = self.special.split(word)
        return [
            *chain.from_iterable(
                [part] if part in self.special_ids else self._pieces(part)
                for part in parts
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_strings = chain.from_iterable(
            words[start:end].to_numpy(zero_copy_only=False)
            for start, end in iter_slice_bounds(words, MEBIBYTE // 8)
        )
        pretoken_lengths = np.fromiter(
            map(len, chain.from_iterable(map(self._pieces, word_strings))), np.int32
        )
        data, word_offsets = texts_to_bytes(words)
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        pretoken_offsets = np.flatnonzero(is_char_boundary)[
            lengths_to_offsets(pretoken_lengths)
        ]
        symbols = self.byte_ids[data]
        pretokens = split_bytes(data, pretoken_offsets)
        for special_token, token_id in self.special_ids.items():
            for index in pc.indices_nonzero(
                pc.equal(pretokens, special_token.encode())
            ).to_pylist():
                start, end = pretoken_offsets[index : index + 2]
                symbols[start], symbols[start + 1 : end] = token_id, _NO_SYMBOL
        symbols = PairIndex(self.rules, symbols, pretoken_offsets).merge_all()
        token_starts = np.flatnonzero(symbols != _NO_SYMBOL)
        return TokenIds(
            symbols[token_starts], np.searchsorted(token_starts, word_offsets)
        ).to_column()

    def encode(self, texts: pa.Array) -> TokenIds:
        return encode_by_word(texts, self._encode_words)


class BytePairDecoder:
    """Decodes token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""

    def __init__(self, description: dict):
        self.spellings = pa.array(
            [*get_token_bytes(description), b""], pa.large_binary()
        )

    def _spell(self, ids: np.ndarray) -> str:
        clamped_ids = np.minimum(ids.astype(np.uint64), len(self.spellings) - 1)
        return str(
            texts_to_bytes(self.spellings.take(clamped_ids))[0], "utf-8", "replace"
        )

    def decode(self, tokens: TokenIds) -> pa.Array:
        texts = (
            self._spell(tokens.ids[start:end])
            for start, end in pairwise(tokens.offsets.tolist())
        )
        return pa.array(texts, pa.string())


def encode(
    docs_df: DataFrame,
    tokenizer: str | None = None,
    packed: bool = False,
    round_trip: bool = False,
    index_bytes: int = 8 * MEBIBYTE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    Special tokens are never inserted, but any that appear in a text are mapped to their ids. Null or empty
    text yields no ids. With ``packed``, ids are stored in a binary column as little-endian uint32 values.
    ``round_trip`` adds the ``decoded`` column of `decode` without needing a second Python worker per task.
    Each pair index covers about ``index_bytes`` of a partition's texts, or one longer text. No shuffle is needed.
    Duplicate rows and null ids are preserved, other columns are dropped, and empty input gives empty output.
    """
    description = read_tokenizer(tokenizer)
    codec_broadcast = broadcast_model(
        docs_df.sparkSession,
        (BytePairEncoder(description), BytePairDecoder(description)),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = codec_broadcast.value
        for batch in split_batches(batches, "text", index_bytes):
            tokens = encoder.encode(batch["text"])
            n_tokens = np.diff(tokens.offsets)
            token_ids = tokens.to_column(packed)
            encoded = {name: batch[name] for name in ("doc_id", *keep)} | {
                "n_tokens": n_tokens,
                "token_ids": token_ids,
            }
            yield pa.record_batch(
                {**encoded, "decoded": decoder.decode(tokens)}
                if round_trip
                else encoded
            )

    texts_df = select_ids_and_texts(docs_df, *keep)
    token_ddl = (
        f"n_tokens long, token_ids {ids_type(packed)}" + ", decoded string" * round_trip
    )
    return texts_df.mapInArrow(
        encode_partition,
        f"{texts_df.drop('text').schema.toNullable().toDDL()}, {token_ddl}",
    )


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into ``decoded``, replacing any existing column of that name.

    Special tokens are included in the text. Null and unknown ids are skipped, a null list decodes to an
    empty string, and invalid UTF-8 is replaced with U+FFFD. Rows are decoded independently, and empty
    input gives empty output.
    """
    decoder_broadcast = broadcast_model(
        df.sparkSession, BytePairDecoder(read_tokenizer(tokenizer))
    )

    @arrow_udf("string")
    def decode_token_ids(token_ids: pa.Array) -> pa.Array:
        return decoder_broadcast.value.decode(TokenIds.from_column(token_ids))

    return df.withColumn("decoded", decode_token_ids("token_ids"))
