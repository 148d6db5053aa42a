"""Text quality classifier based on a sparse ensemble of weighted rules over text statistics.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every root-to-node path in a
shallow tree is a conjunctive rule. Lasso logistic regression selects and weights a few of these rules, which
are compiled into a single column expression. Scoring therefore runs row by row in the JVM without a shuffle,
and each score can be explained by human-readable rules.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    lit,
    when,
    xxhash64,
)

from billwright.errors import InputError
from billwright.functions.columns import let
from billwright.llm.corpus import select_ids_and_texts, text_or_empty
from billwright.llm.lasso import fit_lasso, log_loss
from billwright.llm.text_statistics import STATISTICS, text_statistics
from billwright.operators.grouping import with_pushdown_barrier, first_per_key
from billwright.sources.storage import Location, materialize

# A struct column when scoring, or one NumPy array per statistic when training.
Statistics = Column | Mapping[str, np.ndarray]

# Matches one branch in an MLlib tree debug string; the indentation gives the depth.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
# Prefer a stronger penalty as long as it adds at most this much log loss per example.
_LOSS_TOLERANCE = 0.005


class Condition(NamedTuple):
    """A threshold test: ``statistic > limit`` if ``above`` is true, otherwise ``statistic <= limit``."""

    statistic: str
    above: bool
    limit: float

    def holds(self, statistics: Statistics) -> Column | np.ndarray:
        value = statistics[self.statistic]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


class Rule(NamedTuple):
    """A conjunction of conditions, which fires when all of them hold."""

    conditions: tuple[Condition, ...]

    def fires(self, statistics: Statistics) -> Column | np.ndarray:
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


class RuleEnsemble(NamedTuple):
    """A logistic model whose log odds of good quality are ``intercept`` plus the weights of the rules that fire."""

    intercept: float
    weights: Mapping[Rule, float]

    def measure(self, text: Column) -> Column:
        """Compute only the word count and the statistics that the rules reference."""
        used_statistics = {
            condition.statistic
            for rule in self.weights
            for condition in rule.conditions
        }
        return text_statistics(text, sorted({"n_words", *used_statistics}))

    def score(self, statistics: Column) -> Column:
        """Return the predicted probability of good quality."""
        contributions = (
            when(rule.fires(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *contributions])))

    def main_fault(self, statistics: Column) -> Column:
        """Describe the rule that lowers the score most, or return null if there is none.

        This is either a negative-weight rule that fires or a positive-weight rule that does not.
        """
        reasons = (
            when(
                rule.fires(statistics) == (weight < 0),
                str(rule) if weight < 0 else f"not ({rule})",
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        )
        return coalesce(*reasons, expr("string(NULL)"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble to a new JSON file, so that later crawls can be scored with exactly these rules."""
        rules = [
            {
                "weight": weight,
                "conditions": [condition._asdict() for condition in rule.conditions],
            }
            for rule, weight in self.weights.items()
        ]
        Location(spark, path).write_text(
            json.dumps({"intercept": self.intercept, "rules": rules}, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleEnsemble":
        """Load an ensemble written by `save` and possibly edited by hand. Weights of duplicate rules are summed."""
        if not Location(spark, path).exists():
            raise InputError(f"There are no quality rules at {path}.")
        payload = json.loads(Location(spark, path).read_text())
        weights = {}
        for entry in payload["rules"]:
            rule = Rule(
                tuple(Condition(**condition) for condition in entry["conditions"])
            )
            if not rule.conditions or any(
                condition.statistic not in STATISTICS for condition in rule.conditions
            ):
                raise InputError(
                    f"The rule '{rule}' must test some of: {', '.join(STATISTICS)}."
                )
            weights[rule] = weights.get(rule, 0.0) + entry["weight"]
        return cls(payload["intercept"], weights)

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            f"{weight:+7.3f}  {rule}"
            for rule, weight in [("always", self.intercept), *ranked_rules]
        )


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree to keep the expression shallow when there are many rules."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield a rule for every root-to-node path in an MLlib debug string, dropping redundant looser bounds."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            STATISTICS[int(feature)], comparison == ">", float(threshold)
        )
        tightest_bounds = {condition[:2]: condition for condition in path.values()}
        yield Rule(tuple(sorted(tightest_bounds.values())))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return deduplicated ``statistics`` and ``label`` rows, sorted by their hash ``lot`` for deterministic training."""
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"),
            col("quality").cast("boolean").cast("double").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = select_ids_and_texts(docs).join(broadcast(sampled_labels), "doc_id")
    doc_statistics = labelled_docs.select(
        "doc_id", "label", text_statistics(col("text")).alias("statistics")
    )
    distinct_examples = (
        first_per_key(doc_statistics, ["doc_id"], ["statistics"])
        .drop("doc_id")
        .distinct()
    )
    hashed_examples = distinct_examples.withColumn(
        "lot", xxhash64("statistics", "label")
    )
    return materialize(hashed_examples.repartition(1).sortWithinPartitions("lot"))


def _generate_forest_rules(
    examples: DataFrame, n_trees: int, max_conditions: int
) -> list[Rule]:
    """Fit a random forest and return its distinct rules, shortest first."""
    features = array_to_vector(
        array(*(f"statistics.{name}" for name in STATISTICS))
    ).alias("features")
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_conditions, maxBins=512, seed=0
    )
    forest = classifier.fit(examples.select("label", features))
    return sorted(
        set(extract_tree_rules(forest.toDebugString)),
        key=lambda rule: (len(rule.conditions), rule),
    )


def _weigh(
    candidates: Sequence[Rule], examples: pa.Table, penalties: Sequence[float]
) -> RuleEnsemble:
    """Fit rule weights using the strongest penalty whose loss on a 20% validation split is close to the best.

    When several rules split the examples identically, only the first is kept.
    """
    statistics = {name: examples[name].to_numpy() for name in STATISTICS}
    rules_by_split = {}
    for rule in candidates:
        activations = rule.fires(statistics)
        rules_by_split.setdefault((activations ^ activations[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    labels = examples["label"].to_numpy()
    activations, is_validation = (
        np.column_stack([rule.fires(statistics) for rule in rules]),
        examples["lot"].to_numpy() % 5 == 0,
    )

    def compute_validation_loss(penalty: float) -> float:
        return log_loss(
            activations[is_validation],
            labels[is_validation],
            fit_lasso(activations[~is_validation], labels[~is_validation], penalty),
        )

    losses = {penalty: compute_validation_loss(penalty) for penalty in penalties}
    selected_penalty = max(
        penalty
        for penalty, loss in losses.items()
        if loss <= min(losses.values()) + _LOSS_TOLERANCE
    )
    intercept, *weights = fit_lasso(activations, labels, selected_penalty).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_trees: int = 30,
    max_conditions: int = 3,
    penalties: Sequence[float] = (0.003, 0.001, 0.0003),
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_examples`` documents, sampled from ``labels`` by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Label rows with a null are ignored, an id with
    conflicting labels is treated as bad, and duplicate texts count once. One of the ``penalties`` is selected by
    validation. The result does not depend on the partitioning. Unless both classes are present, the ensemble has
    no rules and scores every text with the Laplace-smoothed fraction of good examples.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    n_good, n_bad = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    rules = (
        _generate_forest_rules(examples, n_trees, max_conditions)
        if n_good and n_bad
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
    return _weigh(
        rules, examples.select("label", "lot", "statistics.*").toArrow(), penalties
    )


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1, and the ``main_fault`` that lowers it most, if any.

    Texts are scored as a whole. A null text is treated as empty, so its statistics are all 0. Rows are scored
    independently, including duplicates and rows with a null id. Other columns are dropped, and empty input
    gives an empty result.
    """
    doc_statistics = with_pushdown_barrier(
        select_ids_and_texts(docs).select(
            "doc_id", ensemble.measure(col("text")).alias("statistics")
        )
    )
    statistics = col("statistics")
    return doc_statistics.select(
        "doc_id",
        ensemble.score(statistics).alias("score"),
        ensemble.main_fault(statistics).alias("main_fault"),
    )


def filter_by_quality_score(
    docs: DataFrame, ensemble: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least ``threshold``, with all columns unchanged."""
    return docs.where(
        let(ensemble.measure(text_or_empty()), ensemble.score) >= threshold
    )
