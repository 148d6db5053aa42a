"""Statistics and scores match a Python reference, and a small rule ensemble detects low-quality held-out text."""

import math
import random
import unicodedata
from itertools import pairwise

import numpy as np
import pytest

from billwright.errors import InputError
from billwright.llm.corpus import text_or_empty
from billwright.llm.lasso import fit_lasso
from billwright.llm.rule_ensemble import (
    RuleEnsemble,
    filter_by_quality_score,
    score_quality,
    train_rule_ensemble,
    extract_tree_rules,
)
from billwright.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, generate_random_texts


def compute_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = "".join(words)

    def char_fraction(categories="", chars=""):
        matches = (
            char in chars
            or categories
            and unicodedata.category(char).startswith(categories)
            for char in word_chars
        )
        return sum(map(bool, matches)) / max(len(word_chars), 1)

    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    return {
        "n_words": float(len(words)),
        "word_length": len(word_chars) * per_word,
        "distinct_words": len(set(words)) * per_word,
        "distinct_pairs": len(set(pairwise([None, *words]))) * per_word,
        "stutters": sum(left == right for left, right in pairwise(words)) * per_word,
        "line_words": len(words) * per_line,
        "distinct_lines": len(set(lines)) * per_line,
        "closed_lines": sum(bool(set(line[-3:]) & set(".!?。")) for line in lines)
        * per_line,
        "capitals": char_fraction("Lu"),
        "digits": char_fraction("N"),
        "full_stops": char_fraction(chars=".。"),
        "pauses": char_fraction(chars=",;:、，"),
        "exclamations": char_fraction(chars="!?"),
        "symbols": char_fraction("S", "#*%&@_\\"),
    }


def make_labelled_examples(seed, count):
    """Yield (doc_id, text, label), with label 0 for texts with symbols or with both uppercase and exclamation marks.

    No single statistic captures the interaction between uppercase and exclamation marks.
    """
    rng = random.Random(seed)
    for doc_id in range(count):
        text, (is_uppercase, has_exclamations, has_symbols) = generate_text(
            rng, rng.randint(20, 80)
        ), (rng.random() < p for p in (0.5, 0.5, 0.1))
        text = (text.upper() if is_uppercase else text).replace(
            " ", "! " if has_exclamations else " "
        )
        yield doc_id, text.replace(" ", " ## ") if has_symbols else text, int(
            not (is_uppercase and has_exclamations or has_symbols)
        )


def train(spark, examples, partitions=3):
    labels = [(doc_id, label) for doc_id, _, label in examples]
    dirty_labels_df = spark.createDataFrame(
        [*labels, *labels[:9], (None, 1), (1, None)], "doc_id long, quality int"
    )
    docs_df = create_corpus_df(
        spark, make_edge_case_rows(*(text for _, text, _ in examples)), partitions
    )
    return train_rule_ensemble(docs_df, dirty_labels_df)


@pytest.fixture(scope="module")
def ensemble(spark):
    return train(spark, list(make_labelled_examples(1, 500)))


def test_saved_rules_round_trip_and_unknown_statistic_is_rejected(
    spark, ensemble, tmp_path
):
    saved_path = tmp_path / "rules.json"
    edited_path = tmp_path / "edited.json"
    ensemble.save(spark, str(saved_path))
    loaded = RuleEnsemble.load(spark, str(saved_path))
    assert (
        ensemble.weights
        and loaded == ensemble
        and list(loaded.weights) == list(ensemble.weights)
    )
    with pytest.raises(InputError, match="no quality rules"):
        RuleEnsemble.load(spark, str(edited_path))
    edited_path.write_text(
        saved_path.read_text().replace('"statistic": "', '"statistic": "x')
    )
    with pytest.raises(InputError, match="must test some of"):
        RuleEnsemble.load(spark, str(edited_path))


def test_statistics_match_reference(spark):
    rows = make_edge_case_rows(
        *generate_random_texts(
            ["a ", "a ", "É", "7", ". ", "!", "€,", "\n", " \r", "。"], 200, 30
        )
    )
    stats_rows = (
        create_corpus_df(spark, rows)
        .select("doc_id", text_statistics(text_or_empty()).alias("of"))
        .collect()
    )
    for (_, actual), (_, text) in zip(
        sorted(stats_rows, key=lambda row: (repr(row.doc_id), row.of.word_length)),
        sorted(
            rows,
            key=lambda row: (
                repr(row[0]),
                compute_text_statistics(row[1])["word_length"],
            ),
        ),
        strict=True,
    ):
        assert (
            actual.asDict() == pytest.approx(compute_text_statistics(text))
            and tuple(actual.asDict()) == STATISTICS
        )


def test_each_statistic_is_the_same_when_computed_individually(spark):
    rows = make_edge_case_rows(
        *generate_random_texts(["a ", "a ", "É", "7", ". ", "!", "€,", "\n"], 50, 30)
    )
    individual_columns = (
        text_statistics(text_or_empty(), [name])[name] for name in STATISTICS
    )
    for combined_stats, *individual_stats in (
        create_corpus_df(spark, rows)
        .select(text_statistics(text_or_empty()), *individual_columns)
        .collect()
    ):
        assert list(combined_stats) == individual_stats


def test_extracts_a_rule_for_every_tree_branch():
    tree = """Tree 0 (weight 1.0):
    If (feature 0 <= 20.5)
     If (feature 0 <= 5.0E-4)
      Predict: 0.0
     Else (feature 0 > 5.0E-4)
      Predict: 1.0
    Else (feature 0 > 20.5)
     Predict: 1.0"""
    assert list(map(str, extract_tree_rules(tree))) == [
        "n_words <= 20.5",
        "n_words <= 0.0005",
        "n_words <= 20.5 and n_words > 0.0005",
        "n_words > 20.5",
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 30)) < 0.3
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    weights = fit_lasso(features, labels.astype(float), penalty=0.02)
    residuals = 1 / (1 + np.exp(-weights[0] - features @ weights[1:])) - labels
    gradient = features.T @ residuals / 2000
    assert (
        np.flatnonzero(weights[1:]).tolist() == [0, 1]
        and abs(gradient[2:]).max() <= 0.02
    )
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.02, 0.02], abs=1e-4
    )


def test_small_ensemble_classifies_held_out_texts(spark, ensemble):
    held_out = list(make_labelled_examples(2, 300))
    scored_rows = sorted(
        score_quality(
            create_corpus_df(spark, [row[:2] for row in held_out]), ensemble
        ).collect()
    )
    assert (
        sum(
            (row.score >= 0.5) == label
            for row, (*_, label) in zip(scored_rows, held_out, strict=True)
        )
        >= 297
    )
    assert all(row.main_fault for row in scored_rows if row.score < 0.1)
    assert len(ensemble.weights) <= 30 and any(
        len(rule.conditions) > 1 for rule in ensemble.weights
    )


def test_compiled_rules_match_reference_without_python_udfs_or_shuffle(
    spark, ensemble, tmp_path
):
    def compute_expected_score(text):
        stats = compute_text_statistics(text)
        matched_weights = (
            weight
            for rule, weight in ensemble.weights.items()
            if all(
                (stats[name] > threshold) == above
                for name, above, threshold in rule.conditions
            )
        )
        return 1 / (1 + math.exp(-ensemble.intercept - sum(matched_weights)))

    rows = make_edge_case_rows(*(text for _, text, _ in make_labelled_examples(3, 50)))
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    scored_df = score_quality(docs_df, ensemble)
    filtered_df = filter_by_quality_score(docs_df, ensemble)
    assert_same_rows(
        scored_df.selectExpr("doc_id", "bigint(score * 1e9) AS score"),
        [
            {"doc_id": doc_id, "score": int(compute_expected_score(text) * 1e9)}
            for doc_id, text in rows
        ],
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in docs_df.collect() if compute_expected_score(row.text) >= 0.5
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (scored_df, filtered_df)
    )
    assert "Python" not in plans and "Exchange" not in plans


def test_training_is_independent_of_partitioning(spark, ensemble):
    assert train(spark, list(make_labelled_examples(1, 500)), partitions=7) == ensemble


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([1, 1], 2 / 3), ([0, 1], 1 / 2)]
)
def test_uninformative_training_data_yields_constant_score(spark, labels, score):
    ensemble = train(
        spark, [(doc_id, "the same text", label) for doc_id, label in enumerate(labels)]
    )
    scores = (
        score_quality(create_corpus_df(spark, make_edge_case_rows()), ensemble)
        .select("score", "main_fault")
        .distinct()
        .collect()
    )
    assert (
        scores == [(pytest.approx(score), None)]
        and score_quality(create_corpus_df(spark, []), ensemble).isEmpty()
    )


def test_two_examples_are_enough_to_train(spark):
    ensemble = train(spark, [(0, "Plain words.", 1), (1, "## ## ##", 0)])
    good_row, bad_row = sorted(
        score_quality(
            create_corpus_df(spark, [(0, "Plain words."), (1, "## ## ##")]), ensemble
        ).collect()
    )
    assert good_row.score > 0.5 > bad_row.score
