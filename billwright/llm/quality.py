"""Text quality rules, applied as a cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are measured on a sample, and rules run in order of rejections per unit
cost. The order affects only run time: a text is kept if and only if no rule rejects it. All rules are row-level
column expressions and need no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from billwright.functions.columns import let
from billwright.llm.corpus import WORD_PATTERN, select_ids_and_texts, text_or_empty
from billwright.operators.grouping import with_pushdown_barrier

WINDOW_WORDS = 8


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_lines(text: Column) -> Column:
    return let(_lines(text), lambda lines: size(lines) - size(array_distinct(lines)))


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words covered by duplicate windows. Duplicates are found by sorting, skipped if all hashes are distinct."""

    def map_windows(func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
        return transform(
            starts, lambda start: func(F.slice(words, start, WINDOW_WORDS), start)
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                get(windows, i - 1)["text"], get(windows, i + 1)["text"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        deltas = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            deltas, lit(0), lambda acc, delta: acc + least(delta, lit(WINDOW_WORDS))
        )

    hashes = map_windows(lambda window, _: xxhash64(window))
    window_texts = map_windows(
        lambda window, start: struct(
            concat_ws(" ", window).alias("text"), start.alias("start")
        )
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            let(
                let(sort_array(window_texts), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


# Metrics available to rules. Words are delimited by ASCII whitespace.
_TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_symbols": lambda text: regexp_count(text, lit("[#*$%&|<>]")),
    "n_dup_lines": _count_repeated_lines,
    "n_lines": lambda text: size(_lines(text)),
}
_WORD_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": size,
    "word_chars": lambda words: length(concat_ws("", words)),
    "n_stutters": _count_consecutive_repeats,
    "n_repeat_words": _count_words_in_repeated_windows,
}
METRICS = (*_WORD_METRICS, *_TEXT_METRICS)


class Rule(NamedTuple):
    """A quality rule. ``rejects`` takes the metrics named in ``measures`` and returns true to reject the text."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def on_columns(self) -> Column:
        """Return the rejection predicate over precomputed metric columns."""
        return self.rejects(*map(col, self.measures))


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 20),
    Rule(
        "repeated_passages",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: 100 * repeated > 30 * words,
    ),
)
# The symbol and word length thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
RULES = (
    *BASE_RULES,
    Rule(
        "symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: ~chars.between(3 * words, 10 * words),
    ),
    Rule(
        "stutter",
        ("n_stutters", "n_words"),
        lambda repeated, words: 100 * repeated > 30 * words,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda repeated, lines: 2 * repeated > lines,
    ),
)


class RuleEstimate(NamedTuple):
    """A rule's mean evaluation time per text, and its rejection rate among texts that pass the earlier rules."""

    rule: Rule
    nanoseconds: float
    rejection: float


def _compute_metric(name: str, text: Column, words: Column) -> Column:
    value = (
        _WORD_METRICS[name](words)
        if name in _WORD_METRICS
        else _TEXT_METRICS[name](text)
    )
    return value.cast("long")


def _evaluate_rule(
    rule: Rule, text: Column, words: Column, precomputed: Collection[str] = ()
) -> Column:
    """Return true on rejection; null passes. Reuses ``precomputed`` metric columns and computes the others once."""
    metrics = array(
        *(
            col(name) if name in precomputed else _compute_metric(name, text, words)
            for name in rule.measures
        )
    )
    is_rejected = let(
        metrics,
        lambda values: rule.rejects(*(values[i] for i in range(len(rule.measures)))),
    )
    return is_rejected.eqNullSafe(True)


def _with_metrics(texts: DataFrame, metric_names: Collection[str]) -> DataFrame:
    """Add a ``words`` column and one column per requested metric."""
    text, words = col("text"), col("words")
    return texts.withColumn("words", _extract_words(text)).withColumns(
        {name: _compute_metric(name, text, words) for name in metric_names}
    )


def _passes_all_rules(rejection_flags: Sequence[Column]) -> Column:
    """Return true if no rejection flag is true, short-circuiting on the first rejection."""
    return coalesce(
        *(when(is_rejected, False) for is_rejected in rejection_flags), lit(True)
    )


def order_by_rejections_per_cost(
    rules: Sequence[Rule], costs: Sequence[float], outcomes: Counter
) -> list[RuleEstimate]:
    """Order rules greedily by how many of the remaining texts they reject per unit cost.

    ``outcomes`` counts the texts for each combination of rejection flags, so a rule made redundant by
    earlier rules moves to the end. Ties are broken by lower cost, then by input order.
    """
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        rejection_counts = {
            i: sum(count for flags, count in outcomes.items() if flags[i])
            for i in remaining
        }
        *_, best = min(
            (-rejection_counts[i] / max(costs[i], 1), costs[i], i) for i in remaining
        )
        cascade.append(
            RuleEstimate(
                rules[best],
                costs[best],
                rejection_counts[best] / max(outcomes.total(), 1),
            )
        )
        outcomes = Counter(
            {flags: count for flags, count in outcomes.items() if not flags[best]}
        )
        remaining.remove(best)
    return cascade


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 2000,
    precomputed: Collection[str] = (),
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` texts and order them by rejections per unit of additional cost.

    The ``precomputed`` metrics are computed regardless, so rules that use only those have zero cost and run first.
    The other rules are evaluated only on texts that pass the zero-cost rules.
    """
    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    zero_cost_rules = [rule for rule in rules if set(rule.measures) <= set(precomputed)]
    rejection_flags = {
        rule: _evaluate_rule(rule, col("text"), col("words"), precomputed)
        for rule in rules
    }

    def get_nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_rules(passes_zero_cost: Column) -> Column:
        results = (
            (
                rejection_flags[rule]
                if rule in zero_cost_rules
                else passes_zero_cost & rejection_flags[rule]
            )
            for rule in rules
        )
        return array(
            get_nano_time(),
            *(
                entry
                for result in results
                for entry in (result.cast("long"), get_nano_time())
            )
        )

    profile = let(
        _passes_all_rules([rejection_flags[rule] for rule in zero_cost_rules]),
        profile_rules,
    ).alias("log")
    log = col("log")
    rule_indices = range(len(rules))
    outcome_stats = (
        with_pushdown_barrier(_with_metrics(sample, precomputed).select(profile))
        .groupBy(array(*(log[2 * i + 1] for i in rule_indices)).alias("verdicts"))
        .agg(
            F.count("*"),
            array(*(F.sum(log[2 * i + 2] - log[2 * i]) for i in rule_indices)),
        )
        .collect()
    )
    outcomes = Counter({tuple(flags): count for flags, count, _ in outcome_stats})
    mean_times = [
        sum(elapsed[i] for *_, elapsed in outcome_stats) / max(outcomes.total(), 1)
        for i in rule_indices
    ]
    costs = [
        0 if rule in zero_cost_rules else time
        for rule, time in zip(rules, mean_times, strict=True)
    ]
    return sorted(
        order_by_rejections_per_cost(rules, costs, outcomes),
        key=lambda step: step.rule not in zero_cost_rules,
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged. An empty input gives an empty result.

    Each row is evaluated independently, including duplicates. The default rules reject null or empty text as too short.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    text = text_or_empty()
    return docs.where(
        let(
            _extract_words(text),
            lambda words: _passes_all_rules(
                [_evaluate_rule(step.rule, text, words) for step in cascade]
            ),
        )
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 2000,
    measures: Sequence[str] = METRICS,
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics named in ``measures``, and ``kept`` (whether it passes every rule).

    Any other metric is computed only for texts that reach its rule. Other columns are dropped, and an empty input
    gives an empty result.

    Available metrics are ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters from
    ``#*$%&|<>``); ``n_lines`` (non-blank lines); ``n_dup_lines`` (non-blank lines that duplicate an earlier one);
    ``n_stutters`` (words equal to the previous word); and ``n_repeat_words`` (words covered by duplicate 8-grams).
    All are 0 for null or empty text, which the default rules reject as too short.
    """
    cascade = plan_cascade(docs, rules, sample_rows, measures)
    passes_rules = _passes_all_rules(
        [
            _evaluate_rule(step.rule, col("text"), col("words"), measures)
            for step in cascade
        ]
    )
    return _with_metrics(select_ids_and_texts(docs), measures).select(
        "doc_id", *measures, passes_rules.alias("kept")
    )
