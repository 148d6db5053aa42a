"""Token files store the reference tokenizer's IDs in order and can be read by Spark or memory-mapped by NumPy."""

from itertools import accumulate, pairwise

import numpy as np
import pytest

from billwright.errors import InputError
from billwright.llm.token_files import read_token_files, write_token_files
from tests.llm.support import create_corpus_df, make_edge_case_rows
from tests.llm.test_byte_pairs import TEXT_FRAGMENTS
from tests.support import generate_random_texts


@pytest.mark.parametrize(("end_id", "item"), [(0, "<u2"), (70_000, "<u4")])
def test_round_trip(spark, tokenizer, tmp_path, end_id, item):
    rows = make_edge_case_rows(
        "ends with !", *generate_random_texts(TEXT_FRAGMENTS, 600, 14)
    )
    output_dir = tmp_path / "tokens [1] é"
    manifest = (
        write_token_files(create_corpus_df(spark, rows), str(output_dir), end_id)
        .orderBy("shard_no")
        .collect()
    )
    # Simulate a partial file left behind by a failed task.
    (output_dir / "tokens-0000000-lost.bin").write_bytes(b"half")

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    encoded_docs = [[*tokenizer.encode(text or "").ids, end_id] for _, text in rows]
    start_offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], doc_no, next(start_offsets), len(token_ids), token_ids)
        for doc_no, (row, token_ids) in enumerate(zip(rows, encoded_docs))
    ]
    assert (
        read_token_files(spark, str(output_dir), range_documents=50)
        .orderBy("doc_no")
        .collect()
        == expected
    )

    memmap_docs = []
    for shard in manifest:
        tokens = np.memmap(output_dir / f"{shard.shard}.bin", item)
        offsets = np.memmap(output_dir / f"{shard.shard}.idx", "<u8")
        assert shard.token_base == sum(map(len, memmap_docs))
        memmap_docs += [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert len(manifest) > 1 and memmap_docs == encoded_docs


def test_empty_table_and_non_empty_output_directory(spark, tmp_path):
    assert write_token_files(create_corpus_df(spark, []), str(tmp_path), 0).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="not empty"):
        write_token_files(create_corpus_df(spark, []), str(tmp_path), 0)
