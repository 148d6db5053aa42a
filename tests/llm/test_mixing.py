"""Source targets follow the weights, the splitting tree assigns each block exactly once, and mixing is deterministic."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from billwright.errors import InputError
from billwright.llm import queries
from billwright.llm.mixing import Mix, MixConfig, SplittingTree, compute_source_targets
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import group_by_key

RECIPE = MixConfig(weights=(5, 2, 1), block_words=100, shard_words=5000)


def sample_rows():
    rng = random.Random(11)
    sources = ["hot"] * 300 + ["Z"] * 5 + ["é"] * 150 + [None] * 100
    rows = [
        (1000 + i, generate_text(rng, rng.randint(1, 80)), source)
        for i, source in enumerate(sources)
    ]
    return (
        rows
        + [(*row, "hot") for row in make_edge_case_rows()]
        + [(5000, "", "without words")]
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert compute_source_targets([10, 90, 900, 0, 50], [5, 2, 1, 5, 0], 1000, 3) == [
        30,
        270,
        700,
        0,
        0,
    ]
    assert compute_source_targets([10, 20], [1, 1], 1000, 3) == [30, 60]


def test_tree_assigns_each_block_once_and_balances_shards():
    quotas = [6000, 0, 1, 3999]
    tree = SplittingTree(quotas, n_shards=201, seed=1)
    shards = [tree.blocks(shard) for shard in range(201)]
    assigned_blocks = sorted(
        pair for sources, blocks in shards for pair in zip(sources, blocks, strict=True)
    )
    assert assigned_blocks == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert {len(sources) for sources, _ in shards} == {49, 50}
    assert np.var([(sources == 0).sum() for sources, _ in shards]) == pytest.approx(
        50 * 0.6 * 0.4, rel=0.3
    )


def test_sources_approximate_targets_regardless_of_partitioning(spark):
    rows = sample_rows()
    mix = Mix(create_corpus_df(spark, rows), RECIPE)
    report = mix.report().collect()
    assert sort_rows(row[:2] for row in report) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in report)
    rows_by_source = group_by_key(report, lambda row: row.source)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in report))
    assert rows_by_source["Z"][0].target == 3 * rows_by_source["Z"][0].source_size
    for source_rows in rows_by_source.values():
        # One very long document accounts for most of the words in the "hot" source.
        tolerance = (
            max(row.size for row in source_rows) / 2
            if source_rows[0].source == "hot"
            else 2
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= tolerance
        )
    assert sort_rows(
        Mix(create_corpus_df(spark, rows[::-1], partitions=7), RECIPE)
        .report()
        .collect()
    ) == sort_rows(report)

    mixed_rows = mix.documents(placed=True).collect()
    expected_placements = Counter(
        (row.doc_id, *placement)
        for row in report
        for placement in zip(row.shards, row.places, strict=True)
    )
    assert (
        Counter((row.doc_id, row.shard, row.place) for row in mixed_rows)
        == expected_placements
    )
    assert {row[:3] for row in mixed_rows} <= set(rows) and {
        row.size for row in mixed_rows
    } == {"size"}


def test_named_weights_exclude_unlisted_sources(spark):
    mixed_rows = (
        Mix(
            create_corpus_df(spark, sample_rows()),
            MixConfig({"é": 3, None: 1}, volume=0.1),
        )
        .documents()
        .collect()
    )
    word_counts = Counter(
        row.source for row in mixed_rows for _ in split_words(row.text)
    )
    assert set(word_counts) == {"é", None} and word_counts["é"] / word_counts[
        None
    ] == pytest.approx(3, rel=0.01)


def test_query_matches_reference_allocation_and_tree_assignments(
    spark, data_dir, tmp_path
):
    docs = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    source_renames = {"src1": None, "src2": "📦", "src3": "\N{REPLACEMENT CHARACTER}"}
    rows = [
        (doc["doc_id"], doc["text"], source_renames.get(doc["source"], doc["source"]))
        for doc in docs
    ]
    rows.append((-1, "too few words", "A"))
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.source_mix(spark, str(tmp_path)).collect()

    names = [*sorted({row[2] for row in rows} - {None}), None]
    sizes = {
        name: sum(len(split_words(row[1])) for row in rows if row[2] == name)
        for name in names
    }
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    for _ in names:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in {*names} - {*capped}
        )
        targets = {
            name: capped.get(name, words_per_weight * weights[name]) for name in names
        }
        capped = {
            name: 3 * sizes[name] for name in names if targets[name] >= 3 * sizes[name]
        }
    assert capped and {row.source: row.target for row in report} == pytest.approx(
        targets
    )
    assert {row.source: row.source_size for row in report} == sizes

    word_counts = Counter()
    positions_by_shard = [[] for _ in range(8)]
    for row in report:
        for shard, position in zip(row.shards, row.places, strict=True):
            word_counts[shard, row.source] += row.size
            positions_by_shard[shard].append(position)
    assert all(
        positions and sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard
    )
    assert {
        name: sum(word_counts[shard, name] for shard in range(8)) for name in names
    } == pytest.approx(targets, rel=0.02)
    tree = SplittingTree(
        [-(-round(targets[name]) // 4096) for name in names], n_shards=8, seed=0
    )
    assignments = {
        (shard, names[source]) for shard in range(8) for source in tree.blocks(shard)[0]
    }
    # A block in which no document starts contributes no rows to its shard.
    assert set(word_counts) <= assignments and len(word_counts) >= 0.9 * len(
        assignments
    )


def test_rejects_mix_exceeding_max_blocks(spark, monkeypatch):
    monkeypatch.setattr("billwright.llm.mixing.MAX_BLOCKS", 3)
    with pytest.raises(InputError, match="block_words to 500 or more"):
        Mix(create_corpus_df(spark, [(1, "word " * 1000, "web")]), RECIPE).report()


def test_empty_table(spark):
    mix = Mix(create_corpus_df(spark, []), RECIPE)
    assert mix.report().isEmpty() and mix.documents().isEmpty()
