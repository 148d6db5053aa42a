"""Tests that the prefix-tree similarity join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from billwright.llm import prefix_tree
from billwright.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from billwright.llm.tiles import TileJoin
from tests.llm.support import (
    create_corpus_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def cluster_by_brute_force(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            merged_group = groups[i] | groups[j]
            for index in merged_group:
                groups[index] = merged_group
    return [
        (
            doc_id,
            len(shingles),
            min({rows[member][0] for member in group} - {None}, default=None),
            n_links,
        )
        for (doc_id, _), shingles, group, n_links in zip(
            rows, shingle_sets, groups, link_counts, strict=True
        )
    ]


def sample_rows():
    rng = random.Random(10)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    words = [f"w{i}" for i in range(14)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(90)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randrange(12))}"
            for _ in range(25)
        ),
        *(" ".join(words[:length]) for length in range(1, 15)),
        *(" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(50)),
        *edit_chain,
        base_text.upper(),
        base_text.replace(" ", "\n\t"),
        "É a",
        "é A",
    ]
    return make_edge_case_rows(*rng.sample(texts, len(texts)))


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_prefix_tree_yields_all_similar_pairs_with_first_common_element(
    monkeypatch, percent
):
    monkeypatch.setattr(prefix_tree, "_FIRST_STEP", 1)
    monkeypatch.setattr(prefix_tree, "_MAX_PROBE_CELLS", 600)
    rng = random.Random(percent)
    input_sets = [
        {*rng.sample(range(12), rng.randint(1, 11)), *[100 + i] * (i % 2)}
        for i in range(160)
    ]
    sets, elements = prefix_tree.renumber(
        [np.array(sorted(input_set)) for input_set in input_sets]
    )
    matches = prefix_tree.PrefixTree(sets.take(range(80)), len(elements)).search(
        sets.take(range(80, 160)), percent
    )
    assert sorted(
        (i, *pair)
        for i, right_indices, first_common in matches
        for pair in zip(right_indices, elements[first_common])
    ) == [
        (i, j, min(left & right))
        for i, left in enumerate(input_sets[:80])
        for j, right in enumerate(input_sets[80:])
        if 100 * len(left & right) >= percent * len(left | right)
    ]


@pytest.mark.parametrize(("width", "percent", "lane_sets"), [(3, 90, 256), (5, 80, 8)])
def test_groups_and_link_counts_match_brute_force(spark, width, percent, lane_sets):
    rows = sample_rows()
    result_df = find_jaccard_groups(
        create_corpus_df(spark, rows), width, percent, lane_sets
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        cluster_by_brute_force(rows, width, percent)
    )


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the number of texts shuffled in each pass of the tile join."""
    original_links, row_counts = TileJoin._links, []
    monkeypatch.setattr(
        TileJoin,
        "_links",
        lambda self, df, once: row_counts.append(df.count())
        or original_links(self, df, once),
    )
    return row_counts


def test_second_pass_merges_groups_linked_across_lanes(spark, texts_sent):
    rows = sample_rows()
    result_df = find_jaccard_groups(
        create_corpus_df(spark, rows), 3, 90, lane_sets=2, count_links=False
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        group[:3] for group in cluster_by_brute_force(rows, 3, 90)
    )
    assert len(texts_sent) == 2


def test_shuffle_size_is_linear_for_large_duplicate_group(spark, texts_sent):
    rng = random.Random(13)
    original = generate_text(rng, 150)
    rows = [
        (doc_id, f"{apply_random_edits(rng, original, 1)} copy{doc_id}")
        for doc_id in range(4000)
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            create_corpus_df(spark, rows), lane_sets=40
        ).collect()
    ] == [0]
    # Comparing against all 100 lanes (sub-buckets) would shuffle each text 100 times.
    assert sum(texts_sent) < 10 * len(rows)


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = sample_rows()
    docs_df = create_corpus_df(spark, rows)
    representatives = {
        row
        for row, group in zip(rows, cluster_by_brute_force(rows, 5, 80), strict=True)
        if group[0] == group[2]
    }
    expected = {row for row in docs_df.collect() if row[:2] in representatives}
    assert sort_rows(drop_near_duplicates(docs_df).collect()) == sort_rows(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()
