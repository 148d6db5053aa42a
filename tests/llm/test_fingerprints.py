"""Tests that SimHash matches a reference implementation and that blocking finds every near-duplicate."""

import random
import string
from collections import Counter

import pytest
import xxhash

from billwright.llm.fingerprints import (
    find_near_duplicates,
    find_near_duplicate_pairs,
    simhash,
)
from tests.llm.support import (
    create_corpus_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.test_scale import get_physical_plan


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    lowercase_words = (
        "".join(char.lower()[0] for char in word) for word in split_words(text)
    )
    term_counts = Counter(
        word.strip(string.punctuation).encode() for word in lowercase_words
    )
    weighted_hashes = [
        (xxhash.xxh3_64_intdigest(term), min(len(term), 12) ** 2 * n.bit_length())
        for term, n in term_counts.items()
    ]
    bit_scores = [
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return signed(sum(1 << bit for bit, score in enumerate(bit_scores) if score > 0))


def test_simhash_matches_reference(spark):
    rng = random.Random(8)
    text = generate_text(rng, 500)
    rows = make_edge_case_rows(
        text, apply_random_edits(rng, text, 2), generate_text(rng, 500), "É, é!"
    )
    actual = create_corpus_df(spark, rows).select("doc_id", simhash("text")).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, fingerprint(text)) for doc_id, text in rows
    )
    original, near_duplicate, unrelated = map(dict(actual).get, range(3))
    assert (
        hamming_distance(original, near_duplicate) <= 3
        and hamming_distance(original, unrelated) > 16
    )


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(0, 256), (6, 256), (3, 40), (8, 20), (12, 4)]
)
def test_finds_all_neighbors_within_hamming_radius(spark, radius, bucket_limit):
    rng = random.Random(9)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))})
        for _ in range(300)
    )
    fingerprints = [signed(center ^ next(flip_masks)) for center in centers * 100]
    rows = [
        *enumerate(fingerprints),
        (5, fingerprints[5]),
        (None, fingerprints[0]),
        (900, None),
    ]

    def get_expected_row(doc_id, doc_hash):
        neighbors = [
            row
            for row in rows
            if None not in (doc_hash, row[1])
            and hamming_distance(doc_hash, row[1]) <= radius
        ] or [(doc_id, doc_hash)]
        return doc_id, len(neighbors) - 1, min({row[0] for row in neighbors} - {None})

    df = spark.createDataFrame(rows, "doc_id long, fingerprint long").selectExpr(
        "*", "'old' AS n_near", "1 AS mask"
    )
    result_df = find_near_duplicates(df, radius, bucket_limit).select(
        "doc_id", "n_near", "first_near_id"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        get_expected_row(*row) for row in rows
    )
    expected_pairs = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= radius
    }
    assert sorted(
        find_near_duplicate_pairs(df, radius, bucket_limit).collect()
    ) == sorted(expected_pairs)


def test_default_radius_detects_lightly_edited_copies(spark):
    rng = random.Random(10)
    originals = [generate_text(rng, 200) for _ in range(20)]
    copies = [apply_random_edits(rng, text, 3) for text in originals]
    assert (
        max(
            hamming_distance(fingerprint(text), fingerprint(copy))
            for text, copy in zip(originals, copies, strict=True)
        )
        > 3
    )
    df = create_corpus_df(spark, list(enumerate(originals + copies))).select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    result_df = find_near_duplicates(df).select("doc_id", "n_near", "first_near_id")
    assert sorted(result_df.collect()) == [
        (doc_id, 1, doc_id % 20) for doc_id in range(40)
    ]


def test_radius_boundary_is_exact_with_multi_block_keys(spark):
    rng = random.Random(11)
    fingerprints = [rng.getrandbits(64) for _ in range(400)]
    fingerprints += [
        original ^ sum(1 << bit for bit in rng.sample(range(64), 8 + n % 2))
        for n, original in enumerate(fingerprints)
    ]
    df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    result_df = find_near_duplicates(df, radius=8, bucket_limit=2).select(
        "doc_id", "n_near"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, 1 - doc_id % 2) for doc_id in range(800)
    ]


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_compares_tiles_in_arrow_batches_and_counts_edge_case_rows(spark, id_type):
    rows = [
        (1, -1),
        (1, -1),
        (None, 2**63 - 1),
        (4, -(2**63)),
        (3, 0),
        (5, None),
        (None, None),
    ]
    rows += [(None, 2**32 - 1), (None, 2**32 - 2)]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    result_df = find_near_duplicates(df.withColumn("doc_id", df.doc_id.cast(id_type)))
    expected = [
        (1, 2, 1),
        (1, 2, 1),
        (None, 2, 1),
        (4, 1, 3),
        (3, 1, 3),
        (5, 0, 5),
        (None, 0, None),
    ]
    expected += [(None, 1, None)] * 2
    assert Counter(
        result_df.selectExpr(
            "bigint(doc_id)", "n_near", "bigint(first_near_id)"
        ).collect()
    ) == Counter(expected)
    plan = get_physical_plan(result_df)
    assert "MapInArrow" in plan and "bit_count" not in plan


def test_empty_table(spark):
    assert find_near_duplicates(
        create_corpus_df(spark, []).select(
            "doc_id", simhash("text").alias("fingerprint")
        )
    ).isEmpty()
