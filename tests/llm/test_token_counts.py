"""Token counts are independent of block boundaries within the files. All token IDs here are synthetic."""

import random

import numpy as np
import pytest

from billwright.llm.token_counts import count_tokens, list_token_files

EOS_TOKEN_ID = 7


def split_documents(files):
    start = 0
    for token_ids in files:
        *terminated_docs, tail = bytes(
            token_id == EOS_TOKEN_ID for token_id in token_ids
        ).split(b"\1")
        for document, terminated in [
            *((doc, True) for doc in terminated_docs),
            *[(tail, False)] * bool(tail),
        ]:
            yield start, len(document), terminated
            start += len(document) + terminated


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 5), (4, 1000)])
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    rng = random.Random(3)
    files = [
        [EOS_TOKEN_ID],
        [],
        [1] * 23,
        [EOS_TOKEN_ID] * 11,
        [1] * 34 + [EOS_TOKEN_ID],
        [1, 1, 1, 1, EOS_TOKEN_ID, 1],
    ]
    files += [
        rng.choices([EOS_TOKEN_ID, EOS_TOKEN_ID << 8, 1, 2, 3], k=rng.randrange(200))
        for _ in range(6)
    ]
    for file_no, token_ids in enumerate(files):
        np.array(token_ids, f"<u{id_bytes}").tofile(tmp_path / f"part {file_no:02}.bin")
    listing_df = list_token_files(spark, str(tmp_path))
    dirty_listing_df = (
        listing_df.union(listing_df)
        .union(listing_df.selectExpr("NULL", "length"))
        .selectExpr("*", "1 AS size")
    )
    counts_df = (
        count_tokens(dirty_listing_df, EOS_TOKEN_ID, id_bytes, block_tokens)
        .drop("path")
        .orderBy("doc_no")
    )
    assert counts_df.collect() == [
        (doc_no, *document) for doc_no, document in enumerate(split_documents(files))
    ]


def test_empty_directory_and_truncated_file(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).isEmpty()
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole number of ids"):
        count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID)
