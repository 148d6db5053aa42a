"""Quality metrics match a brute-force reference, and the rule cascade affects cost but not results."""

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import assert_true, raise_error, size, when

from billwright.llm import quality, queries
from billwright.llm.quality import (
    RULES,
    Rule,
    assess_quality,
    filter_by_quality_rules,
    order_by_rejections_per_cost,
    plan_cascade,
)
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, generate_random_texts


def compute_expected_quality(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_words, word_chars, n_symbols = (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
    )
    n_adjacent_repeats = sum(left == right for left, right in pairwise(words))
    n_dup_lines = len(lines) - len(set(lines))
    passes_word_checks = (
        n_words >= 20
        and 100 * max(n_repeat_words, n_adjacent_repeats) <= 30 * n_words
        and 10 * n_symbols <= n_words
    )
    return {
        "doc_id": doc_id,
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_lines": len(lines),
        "n_dup_lines": n_dup_lines,
        "n_stutters": n_adjacent_repeats,
        "n_repeat_words": n_repeat_words,
        "kept": passes_word_checks
        and 3 * n_words <= word_chars <= 10 * n_words
        and 2 * n_dup_lines <= len(lines),
    }


def sample_rows():
    rng = random.Random(2)
    passage = generate_text(rng, 9)
    text = generate_text(rng, 30)
    low_quality_texts = [
        text.replace(" ", " | "),
        " ".join(word for word in text.split() for _ in range(3)),
        "1 2 3\n" * 5 + text,
    ]
    boundary_texts = [
        generate_text(rng, 19),
        generate_text(rng, 20),
        *(f"{passage} {generate_text(rng, gap)} {passage}" for gap in (41, 42)),
    ]
    fuzz_texts = generate_random_texts(
        ["a ", "a ", "b ", "📦#\n", "\n", " \r", "\x0b\xa0"], 300, 70
    )
    return make_edge_case_rows(text, *low_quality_texts, *boundary_texts, *fuzz_texts)


def test_metrics_and_kept_flag_match_reference(spark):
    rows = sample_rows()
    assert_same_rows(
        assess_quality(create_corpus_df(spark, rows)),
        [compute_expected_quality(*row) for row in rows],
    )


def test_filter_preserves_columns_without_python_udfs_or_shuffle(spark, tmp_path):
    rows = sample_rows()
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    filtered_df = filter_by_quality_rules(docs_df)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in docs_df.collect() if compute_expected_quality(*row[:2])["kept"]
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows():
    outcomes = Counter({(1, 1, 0, 0): 40, (0, 0, 1, 0): 10, (0, 0, 0, 0): 50})
    cascade = order_by_rejections_per_cost(
        ["dear", "cheap twin", "rare", "idle"], [8, 2, 4, 1], outcomes
    )
    assert [(step.rule, step.rejection) for step in cascade] == [
        ("cheap twin", 0.4),
        ("rare", 10 / 60),
        ("idle", 0),
        ("dear", 0),
    ]


def test_cascade_uses_measured_rule_costs(spark):
    docs_df = create_corpus_df(
        spark, [(doc_id, "a b c " * 3000) for doc_id in range(30)], partitions=1
    )
    cascade = plan_cascade(
        docs_df,
        [RULES[1], Rule("too_long", ("n_words",), lambda n_words: n_words > 5000)],
    )
    assert [step.rule.name for step in cascade] == ["too_long", "repeated_passages"]


def test_cascade_short_circuits_on_rejected_rows(spark, monkeypatch):
    failing_rule = Rule(
        "failing", ("n_words",), lambda n_words: assert_true(n_words >= 20).isNotNull()
    )
    steps = [quality.RuleEstimate(rule, 0, 0) for rule in (RULES[0], failing_rule)]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: steps)
    assert (
        filter_by_quality_rules(
            create_corpus_df(spark, [(1, "short"), (2, "word " * 20)])
        ).count()
        == 1
    )


def test_report_skips_remaining_metrics_for_rejected_rows(spark, tmp_path, monkeypatch):
    def raise_on_short_text(words):
        return when(size(words) < 20, raise_error("saw a rejected text")).otherwise(0)

    monkeypatch.setitem(quality._WORD_METRICS, "n_stutters", raise_on_short_text)
    create_corpus_df(
        spark, [(1, "short"), (2, generate_text(random.Random(3), 30))]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.quality_report(spark, str(tmp_path))
    assert [row.kept for row in sorted(report_df.collect())] == [False, True]
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("[#*$%&|<>]")
        == 1
    )


def test_empty_table(spark):
    assert (
        assess_quality(create_corpus_df(spark, [])).isEmpty()
        and filter_by_quality_rules(create_corpus_df(spark, [])).isEmpty()
    )
