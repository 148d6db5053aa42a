"""Identify an invoice's supplier from its file name, its text or the uploader's hint.

A list of rules is embedded in the query plan as one array literal, so classification is a projection with no
join or shuffle. A DataFrame of rules, which may be of any size, is joined through `rule_index`, and each file
is then evaluated in the same way against only its candidate rules.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    contains,
    exists,
    explode_outer,
    expr,
    get,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    replace,
    rlike,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

from billwright.functions import paths
from billwright.functions.columns import ColumnOrName, typed_literal, let
from billwright.functions.literals import extract_required_literals
from billwright.functions.text import with_regex_flags
from billwright.operators.grouping import (
    with_pushdown_barrier,
    join_aggregate,
    union_all,
)
from billwright.operators.rule_index import with_candidate_rules
from billwright.schemas import UNKNOWN_SUPPLIER
from billwright.settings import SupplierRule, SupplierRules
from billwright.sources.storage import materialize

MIN_LENGTH_FOR_TYPOS = 5

_RULE_FIELDS = "rule_id bigint, supplier_type string, pattern string"
_LITERAL_CHARS = "A-Za-z0-9 @&',/_-"
# Letters that match an ASCII letter case-insensitively but do not lower-case to it.
_ASCII_LOOKALIKES = {
    "i\N{COMBINING DOT ABOVE}": "i",
    "\N{LATIN SMALL LETTER DOTLESS I}": "i",
    "\N{LATIN SMALL LETTER LONG S}": "s",
}


def _rules_for(rules: Sequence[SupplierRule], applies_to: str) -> list[dict]:
    return [asdict(rule) for rule in sorted(rules) if rule.applies_to == applies_to]


def _or_unknown(supplier_type: ColumnOrName) -> Column:
    return coalesce(supplier_type, lit(UNKNOWN_SUPPLIER))


def _normalized_file_name() -> Column:
    return replace(lower(paths.file_name()), lit(" "), lit("_"))


def _rule_rows(rules: DataFrame, applies_to: str) -> DataFrame:
    return rules.where(col("applies_to") == applies_to).select(
        "rule_id", "supplier_type", "pattern"
    )


def _with_name_rule(files: DataFrame, rules: SupplierRules) -> DataFrame:
    """Add ``_rule``: the first rule whose pattern occurs in the file name of ``path``, or null."""
    if isinstance(rules, DataFrame):
        rule_literals = _rule_rows(rules, "name").selectExpr(
            "struct(*) AS rule", "array(pattern) AS literals"
        )
        files, candidates = with_candidate_rules(
            files, _normalized_file_name(), rule_literals, "_rule"
        ), col("_rule")
    else:
        candidates = typed_literal(
            _rules_for(rules, "name"), f"array<struct<{_RULE_FIELDS}>>"
        )

    def find_first_match(name: Column) -> Column:
        return get(
            F.filter(candidates, lambda rule: contains(name, rule["pattern"])), 0
        )

    return files.withColumn("_rule", let(_normalized_file_name(), find_first_match))


def with_name_supplier(files: DataFrame, rules: SupplierRules) -> DataFrame:
    """Add the ``supplier_type`` of the first rule whose pattern occurs in the file name of ``path``, or 'unknown'."""
    return (
        _with_name_rule(files, rules)
        .withColumn("supplier_type", _or_unknown("_rule.supplier_type"))
        .drop("_rule")
    )


def classify_by_name(files: DataFrame, rules: SupplierRules) -> DataFrame:
    """Return each file's ``supplier_type`` based on its name, and the matching ``rule_id``."""
    matched = _with_name_rule(files, rules)
    return matched.select(
        "file_id",
        _or_unknown("_rule.supplier_type").alias("supplier_type"),
        "_rule.rule_id",
    )


def required_prefix(pattern: str) -> str:
    """Return the lower-cased literal prefix that every match of the pattern starts with, or '' if there is none."""
    if "|" in pattern:
        return ""
    return re.match(rf"(?:[{_LITERAL_CHARS}](?![?*{{]))*", pattern).group().lower()


def explode_pattern_alternatives(pattern: ColumnOrName) -> Column:
    """Explode a pattern into one row of required literals per alternative.

    Only rule patterns go through the Python UDF, never document texts.
    """

    @arrow_udf("array<array<string>>")
    def extract_alternatives(patterns: pa.Array) -> pa.Array:
        results = [
            [literals or [""] for literals in extract_required_literals(regex)]
            for regex in patterns.to_pylist()
        ]
        return pa.array(results, pa.list_(pa.list_(pa.string())))

    return explode_outer(extract_alternatives(pattern))


def _fold_case(text: ColumnOrName) -> Column:
    lowered = lower(text)
    for lookalike, letter in _ASCII_LOOKALIKES.items():
        lowered = replace(lowered, lit(lookalike), lit(letter))
    return lowered


def _content_hits(text: ColumnOrName, rules: Sequence[SupplierRule]) -> Column:
    """Return the content rules that match the text case-insensitively, or null for a null or empty text.

    Prefiltering with a substring search for each rule's required prefix avoids nearly all regex evaluations.
    """
    prepared_rules, first_rule_ids = [], {}
    for rule in _rules_for(rules, "content"):
        prepared_rules.append(
            {
                **rule,
                "place": len(prepared_rules),
                "pattern": with_regex_flags(rule["pattern"], ignore_case=True),
                "start": required_prefix(rule["pattern"]),
                "seniority": -first_rule_ids.setdefault(
                    rule["supplier_type"], rule["rule_id"]
                ),
            }
        )
    content_rules = typed_literal(
        prepared_rules,
        f"array<struct<{_RULE_FIELDS}, place int, start string, seniority bigint>>",
    )

    def matches_rule(index: Column, low: int, high: int) -> Column:
        """Match the pattern at ``index``, found by binary search. Literal patterns compile only once per task."""
        if high - low <= 1:
            return (
                rlike(text, lit(prepared_rules[low]["pattern"]))
                if high > low
                else lit(False)
            )
        middle = (low + high) // 2
        return when(index < middle, matches_rule(index, low, middle)).otherwise(
            matches_rule(index, middle, high)
        )

    def find_hits(folded_text: Column) -> Column:
        return F.filter(
            content_rules,
            lambda rule: contains(folded_text, rule["start"])
            & matches_rule(rule["place"], 0, len(prepared_rules)),
        )

    return when(octet_length(text) > 0, let(_fold_case(text), find_hits))


def _with_content_hits(texts: DataFrame, rules: SupplierRules) -> DataFrame:
    """Add ``_hits``: the content rules that match ``text``, each with its supplier's ``seniority`` tie-breaker."""
    if not isinstance(rules, DataFrame):
        return texts.withColumn("_hits", _content_hits("text", rules))
    content_rules = _rule_rows(rules, "content")
    priorities = content_rules.groupBy("supplier_type").agg(
        (-F.min("rule_id")).alias("seniority")
    )
    rule_literals = join_aggregate(content_rules, priorities, ["supplier_type"]).select(
        struct(*content_rules.columns, "seniority").alias("rule"),
        explode_pattern_alternatives("pattern").alias("literals"),
    )
    flags = lit(with_regex_flags("", ignore_case=True))
    hits = F.filter("_hits", lambda rule: rlike("text", concat(flags, rule["pattern"])))
    candidates = with_candidate_rules(texts, _fold_case("text"), rule_literals, "_hits")
    return candidates.withColumn("_hits", when(octet_length("text") > 0, hits))


def _top_supplier(hits: Column) -> Column:
    """Return ``score`` and ``supplier_type`` of the supplier with the most hits; ties go to the one listed first."""

    def score_supplier(hit: Column) -> Column:
        score = size(
            F.filter(hits, lambda other: other["seniority"] == hit["seniority"])
        )
        return struct(
            score.alias("score"),
            hit["seniority"],
            hit["supplier_type"].alias("supplier_type"),
        )

    return array_max(transform(hits, score_supplier))


def with_content_supplier(texts: DataFrame, rules: SupplierRules) -> DataFrame:
    """Add the ``supplier_type`` with the most rules matching ``text``, and that match count as ``score``."""
    return (
        _with_content_hits(texts, rules)
        .withColumn("_leader", let("_hits", _top_supplier))
        .withColumns(
            {
                "supplier_type": _or_unknown("_leader.supplier_type"),
                "score": expr("coalesce(_leader.score, 0)"),
            }
        )
        .drop("_hits", "_leader")
    )


def resolve(documents: DataFrame, rules: SupplierRules) -> DataFrame:
    """Resolve each supplier by hint, then file name, then content, and flag conflicts between name and content."""
    classified = (
        with_content_supplier(documents, rules)
        .withColumnRenamed("supplier_type", "by_content")
        .transform(with_name_supplier, rules)
        .withColumnRenamed("supplier_type", "by_name")
    )
    hint = col("supplier_hint")
    by_name = col("by_name")
    by_content = col("by_content")
    has_hint = hint != ""
    name_matched = by_name != UNKNOWN_SUPPLIER
    content_matched = by_content != UNKNOWN_SUPPLIER
    return classified.select(
        "file_id",
        when(has_hint, hint)
        .when(name_matched, by_name)
        .otherwise(by_content)
        .alias("supplier_type"),
        when(has_hint, "hint")
        .when(name_matched, "name")
        .when(content_matched, "content")
        .otherwise("none")
        .alias("decided_by"),
        by_name,
        by_content,
        (name_matched & content_matched & (by_name != by_content)).alias("conflict"),
    )


def count_rule_hits(texts: DataFrame, rules: SupplierRules) -> DataFrame:
    """Count each content rule's matching texts: in total, as the sole match, and where another supplier was chosen."""
    text_hits = _with_content_hits(texts, rules).selectExpr("_hits AS hits")
    classified = with_pushdown_barrier(
        text_hits.select(
            "hits", _top_supplier(col("hits"))["supplier_type"].alias("winner")
        )
    )
    rule_hits = classified.selectExpr(
        "inline(hits)", "winner", "size(hits) AS hit_total"
    )
    # Add an uncounted placeholder row per rule so that rules with no matches still appear in the output.
    if isinstance(rules, DataFrame):
        all_rules = _rule_rows(rules, "content")
    else:
        rule_array = typed_literal(
            _rules_for(rules, "content"), f"array<struct<{_RULE_FIELDS}>>"
        )
        all_rules = texts.sparkSession.range(1, numPartitions=1).select(
            inline(rule_array)
        )
    return (
        union_all(rule_hits, all_rules)
        .groupBy("rule_id", "supplier_type")
        .agg(
            expr("count(winner) AS hit_count"),
            expr("count_if(hit_total = 1) AS sole_count"),
            expr("count_if(winner != supplier_type) AS lost_count"),
        )
    )


def _split_name_rules(rules: Sequence[SupplierRule]) -> Column:
    prepared_rules = []
    for rule in _rules_for(rules, "name"):
        pattern = rule["pattern"]
        if len(pattern) >= MIN_LENGTH_FOR_TYPOS:
            middle = len(pattern) // 2
            widths = [len(pattern) - 1, len(pattern), len(pattern) + 1]
            prepared_rules.append(
                {
                    **rule,
                    "halves": [pattern[:middle], pattern[middle:]],
                    "widths": widths,
                }
            )
    return typed_literal(
        prepared_rules,
        f"array<struct<{_RULE_FIELDS}, halves array<string>, widths array<int>>>",
    )


def find_misspelled_names(files: DataFrame, rules: SupplierRules) -> DataFrame:
    """Return files whose name matches no name rule but contains a substring one edit away from a rule's pattern."""
    name = col("name")
    unmatched = (
        _with_name_rule(files, rules)
        .where("_rule IS NULL")
        .select("file_id", _normalized_file_name().alias("name"))
    )
    if isinstance(rules, DataFrame):
        split_rules = (
            _rule_rows(rules, "name")
            .where(length("pattern") >= MIN_LENGTH_FOR_TYPOS)
            .selectExpr(
                "*",
                "array(left(pattern, length(pattern) DIV 2), substr(pattern, length(pattern) DIV 2 + 1)) AS halves",
                "sequence(length(pattern) - 1, length(pattern) + 1) AS widths",
            )
        )
        rule_literals = split_rules.selectExpr(
            "struct(*) AS rule",
            "explode(transform(halves, half -> array(half))) AS literals",
        )
        unmatched = with_candidate_rules(
            materialize(unmatched), name, rule_literals, "rules"
        )
        candidates = col("rules")
    else:
        candidates = _split_name_rules(rules)

    def is_fuzzy_match(rule: Column) -> Column:
        def is_fuzzy_match_at(start: Column) -> Column:
            substrings = transform(
                rule["widths"], lambda width: substr(name, start, width)
            )
            return exists(
                substrings,
                lambda substring: levenshtein(substring, rule["pattern"], 1) == 1,
            )

        # A single edit leaves one half of the pattern intact, so this cheap prefilter eliminates most rules.
        contains_half = exists(rule["halves"], lambda half: contains(name, half))
        return contains_half & exists(sequence(lit(1), length(name)), is_fuzzy_match_at)

    fuzzy_matches = with_pushdown_barrier(
        unmatched.select("file_id", F.filter(candidates, is_fuzzy_match).alias("rules"))
    )
    return fuzzy_matches.where("size(rules) > 0").selectExpr(
        "file_id",
        "rules[0].rule_id AS rule_id",
        "rules[0].supplier_type AS supplier_type",
        "size(array_distinct(rules.supplier_type)) AS supplier_count",
    )
