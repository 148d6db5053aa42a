"""Tests that BPE encoding and decoding match the tokenizers library."""

import os

import pyarrow as pa
import pytest

from billwright.errors import InputError
from billwright.llm.byte_pairs import BytePairEncoder, decode, encode
from billwright.llm.token_ids import read_tokenizer
from tests.llm.support import create_corpus_df, sort_rows, make_edge_case_rows
from tests.support import generate_random_texts

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "a",
    "aaa",
    "the",
    "'s",
    "'ll",
    "'",
    "0",
    "000",
    "²",
    ".",
    "-",
    "----",
    "à",
    "é",
    "ж",
    "漢",
    "📦",
    "\u088f",
    "<|endoftext|>",
    "<|",
    "\x00",
]


def test_token_ids_match_tokenizers_library(tokenizer):
    texts = [
        *generate_random_texts(TEXT_FRAGMENTS, 5000, 14),
        "".join(map(chr, range(0, 0xD800, 7))),
        "=" * 5001,
        "ab" * 3000,
    ]
    ids = (
        BytePairEncoder(read_tokenizer())
        .encode(pa.array(texts))
        .to_column()
        .to_pylist()
    )
    assert ids == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_rows(spark, tokenizer, packed):
    rows = make_edge_case_rows("two <|endoftext|> texts")
    encoded_df = encode(
        create_corpus_df(spark, rows), packed=packed, round_trip=True, index_bytes=1000
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    for decoded_df in (encoded_df, decode(encoded_df.drop("decoded"))):
        assert sort_rows(decoded_df.drop("token_ids").collect()) == sort_rows(expected)


def test_decode_handles_nulls_unknown_ids_and_incomplete_utf8(spark, tokenizer):
    id_lists = [
        None,
        [],
        [31373, None, -1, 10**6, 995],
        [127],
        [8582, 241, 64],
        [50256],
    ]
    df = spark.createDataFrame(
        [(ids, "replaced") for ids in id_lists], "token_ids array<int>, decoded string"
    )
    filtered_ids = [
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    ]
    assert [row.decoded for row in decode(df).collect()] == tokenizer.decode_batch(
        filtered_ids, skip_special_tokens=False
    )


def test_empty_table(spark):
    assert decode(encode(create_corpus_df(spark, []))).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(InputError, match="not a plain byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
