"""Roots and proofs match a reference Merkle tree, and any change to a row is detected."""

from collections import Counter

import pytest

from billwright.errors import InputError
from billwright.llm.merkle import (
    ManifestLayout,
    Manifest,
    compute_root_from_proof,
    write_manifest,
)
from tests.llm import plain_merkle
from tests.llm.support import create_corpus_df, sort_rows, make_edge_case_rows

# The last two source names would sort in the opposite order in UTF-16.
SOURCES = [
    None,
    "",
    "lone",
    "two",
    "two",
    *["nine"] * 9,
    *["\N{REPLACEMENT CHARACTER}"] * 4,
    *["📦"] * 10,
]
ROWS = [(*row, "hot") for row in make_edge_case_rows()] + [
    (100 - n, f"text {n}", source) for n, source in enumerate(SOURCES)
]


def build_expected_entries(rows, arity):
    leaves = [
        (doc_id, source, plain_merkle.hash_leaf(doc_id, source, text))
        for doc_id, text, source in rows
    ]
    return plain_merkle.entries(leaves, arity)


def normalize_proof_rows(rows):
    return sort_rows((*row[:4], list(map(tuple, row[4])), *row[5:]) for row in rows)


@pytest.fixture(scope="module", params=[2, 3, 5])
def manifest(request, spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(
        create_corpus_df(spark, ROWS, partitions=request.param),
        manifest_dir,
        ManifestLayout(arity=request.param),
    )
    return Manifest(spark, manifest_dir)


def test_proofs_match_reference_tree(manifest):
    expected = build_expected_entries(ROWS, manifest.layout.arity)
    proofs_df = manifest.proofs().select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
        compute_root_from_proof("leaf", "proof"),
    )
    assert normalize_proof_rows(proofs_df.collect()) == sort_rows(
        (None if key is None else str(key), *entry, manifest.root)
        for key, *entry in expected
    )
    assert {row.subroot for row in manifest.subroots().collect()} == {
        entry[2] for entry in expected
    }


def test_only_unchanged_rows_pass_verification(spark, manifest):
    changed_rows = [
        (0, "", "hot"),
        (1, None, "hot"),
        (3, "one", "two"),
        (-7, "other", "hot"),
        (None, "", "hot"),
    ]
    unlisted_row = (500, "text 0", None)
    results = manifest.verify(
        create_corpus_df(spark, [*ROWS, *changed_rows, unlisted_row])
    ).collect()
    expected = [(row[0], True) for row in ROWS] + [
        (row[0], False) for row in (*changed_rows, unlisted_row)
    ]
    assert sort_rows((row.doc_id, row.verified) for row in results) == sort_rows(
        expected
    )
    failed_by_id = {row.doc_id: row for row in results if not row.verified}
    assert failed_by_id[500].proof is None and failed_by_id[500].folded_root is None
    for doc_id, text, source in changed_rows:
        row = failed_by_id[doc_id]
        assert row.folded_root == plain_merkle.fold(
            plain_merkle.hash_leaf(doc_id, source, text), row.proof
        )


def test_reports_missing_duplicate_and_changed_rows_as_discrepancies(spark, manifest):
    assert manifest.discrepancies(create_corpus_df(spark, ROWS[::-1])).isEmpty()
    for input_rows in (
        [],
        [*ROWS[2:], *ROWS[-3:], (ROWS[0][0], "changed", "hot"), (None, "new", None)],
    ):
        missing, unlisted = (
            Counter(
                key if key is None else str(key)
                for key, *_ in (Counter(left) - Counter(right)).elements()
            )
            for left, right in ((ROWS, input_rows), (input_rows, ROWS))
        )
        expected = [(key, missing[key], unlisted[key]) for key in missing | unlisted]
        assert sort_rows(
            manifest.discrepancies(create_corpus_df(spark, input_rows)).collect()
        ) == sort_rows(expected)


@pytest.mark.parametrize("manifest", [3], indirect=True)
def test_amended_manifest_matches_full_rebuild(spark, manifest, tmp_path):
    # These keys would sort differently as strings. Key 98 is the only row in its group.
    added_rows = [
        (3, "replaced", "two"),
        (1000, None, "nine"),
        (9, "", "nine"),
        (None, "new", "new"),
        ROWS[-1],
    ]
    deleted_keys = [3, 3, 98, None, 12345]
    amended = manifest.amend(
        str(tmp_path),
        create_corpus_df(spark, added_rows),
        create_corpus_df(spark, [(key, "any", None) for key in deleted_keys]),
    )
    expected = build_expected_entries(
        [row for row in ROWS if row[0] not in deleted_keys] + added_rows, 3
    )
    assert normalize_proof_rows(amended.proofs().drop("source").collect()) == sort_rows(
        (None if key is None else str(key), *entry) for key, *entry in expected
    )
    with pytest.raises(InputError, match="written anew"):
        manifest.amend(
            str(tmp_path / "other"),
            create_corpus_df(spark, []).selectExpr("0.5 AS doc_id", "text", "source"),
        )


def test_single_leaf_is_the_root(spark, tmp_path):
    docs_df = create_corpus_df(spark, [(1, "é", None)])
    leaf_hash = plain_merkle.digest("1:1-2:é")
    assert write_manifest(docs_df, str(tmp_path)).verify(docs_df).collect() == [
        (1, leaf_hash, leaf_hash, leaf_hash, [], leaf_hash, True)
    ]


def test_empty_table(spark, tmp_path):
    with pytest.raises(InputError, match="no complete manifest"):
        Manifest(spark, str(tmp_path))
    manifest = write_manifest(create_corpus_df(spark, []), str(tmp_path))
    assert manifest.root is None and manifest.proofs().isEmpty()
    assert [
        row.verified
        for row in manifest.verify(create_corpus_df(spark, ROWS[:1])).collect()
    ] == [False]
    amended = manifest.amend(
        str(tmp_path / "next"), create_corpus_df(spark, [(1, "é", None)])
    )
    assert amended.root == plain_merkle.digest("1:1-2:é")
