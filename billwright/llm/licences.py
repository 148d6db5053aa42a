"""Licence detection using a trained paragraph classifier.

A multinomial logistic regression over sparse word unigrams and bigrams predicts each paragraph's licence
family, or the class ``unknown``, whose bias is calibrated on held-out examples. A prediction is confirmed
only if the paragraph also covers most of one of the family's templates. Scores are then summed across
paragraphs, so that a licence text is not mistaken for another licence it mentions. Training runs in MLlib;
scanning uses only row-level column expressions and needs no shuffle.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    expr,
    flatten,
    inline,
    lit,
    log,
    lower,
    map_keys,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from billwright.functions.columns import typed_literal, let, drop_first
from billwright.llm import licence_notices as notices
from billwright.llm.corpus import select_ids_and_texts, text_or_empty
from billwright.operators.grouping import with_pushdown_barrier

PhrasesByFamily = Mapping[str, Sequence[str]]
Templates = Mapping[str, Sequence[Sequence[str]]]

UNKNOWN = "unknown"
MIN_TEMPLATE_COVERAGE = 0.8
# A paragraph ends after a line with sentence-ending punctuation, or at a line with no letters or digits.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[^\p{L}\p{N}\n]*+\n)"
# Matches a run of all-caps words, where uppercase does not indicate a licence name.
_ALL_CAPS_PATTERN = r"(?<!\p{L})(?:\p{Lu}++\P{L}++){3}\p{Lu}{2}"
_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


class LicenceModel(NamedTuple):
    """Trained classifier: ``weights`` maps n-grams to per-class logits, ``templates`` maps families to n-gram sets."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Templates


def _has_licence_keyword(paragraph: Column) -> Column:
    return paragraph.rlike(f"(?i){notices.KEYWORD_PATTERN}")


def _extract_ngrams(paragraph: Column) -> Column:
    def with_bigrams(words: Column) -> Column:
        return array_union(
            words,
            zip_with(
                words,
                drop_first(words, 1),
                lambda left, right: concat_ws(" ", left, right),
            ),
        )

    homonym_pattern = "|".join(
        form for name in notices.HOMONYMS for form in (name, name.title())
    )
    case_adjusted = when(
        paragraph.rlike(_ALL_CAPS_PATTERN) & ~_has_licence_keyword(paragraph),
        lower(paragraph),
    ).otherwise(paragraph)
    cleaned = regexp_replace(
        case_adjusted,
        rf"\b(?<!(?i:licen[cs]e):? )(?:{homonym_pattern})\b(?![ -](?i:licen[cs]))",
        "",
    )
    normalised = replace(lower(cleaned), lit("licence"), lit("license"))
    return let(regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0), with_bigrams)


def _max_template_coverage(templates: Column, ngrams: Column) -> Column:
    coverages = transform(
        templates,
        lambda template: size(array_intersect(ngrams, template)) / size(template),
    )
    return coalesce(array_max(coverages), lit(0.0))


def _build_prefilter_pattern(
    templates: Sequence[Sequence[str]], min_coverage: float
) -> str:
    """Build a regex from each template's longest n-grams, using one more than ``min_coverage`` allows to be missing."""
    patterns = set()
    for template in templates:
        min_matches = sum(
            matches / len(template) < min_coverage for matches in range(len(template))
        )
        if not min_matches:
            return ""
        for ngram in sorted(template, key=len)[min_matches - 1 :]:
            ngram_pattern = r"[^\p{L}\p{N}]++".join(map(re.escape, ngram.split()))
            patterns.add(
                f"(?-i:{ngram.upper()})" if ngram in notices.HOMONYMS else ngram_pattern
            )
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(patterns))})(?![\p{{L}}\p{{N}}])"


def _is_candidate(
    paragraph: Column, templates: Templates, min_coverage: float
) -> Column:
    """Check for a licence keyword or enough template coverage. The prefilter skips n-gram extraction for most prose."""
    all_templates = [
        template
        for family_templates in templates.values()
        for template in family_templates
    ]
    coverage = let(
        _extract_ngrams(paragraph),
        lambda ngrams: _max_template_coverage(
            typed_literal(all_templates, "array<array<string>>"), ngrams
        ),
    )
    matches_template = paragraph.rlike(
        _build_prefilter_pattern(all_templates, min_coverage)
    ) & (coverage >= min_coverage)
    return _has_licence_keyword(paragraph) | matches_template


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def _build_templates(
    spark: SparkSession, names: PhrasesByFamily, clauses: PhrasesByFamily
) -> Templates:
    families = sorted({*names, *clauses})
    rows = [
        {"family": family, "texts": [*names.get(family, ()), *clauses.get(family, ())]}
        for family in families
    ]
    without_article = expr(
        "transform(texts, text -> regexp_replace(text, '^(the|a) ', ''))"
    )
    phrases_df = _create_literal_df(spark, rows, "family string, texts array<string>")
    return dict(
        phrases_df.select(
            "family", transform(without_article, _extract_ngrams)
        ).collect()
    )


def _sample_background_ngrams(
    docs: DataFrame, sample_size: int, templates: Templates, vocabulary: Sequence[str]
) -> list[list[str]]:
    """Return negative examples: the in-vocabulary n-grams of one paragraph per hash-sampled text, excluding notices."""
    texts_df = docs.select(text_or_empty().alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    sampled_hashes = [
        text_hash
        for (text_hash,) in texts_df.select("lot").orderBy("lot").take(sample_size)
    ]
    paragraph = let(
        split("text", _PARAGRAPH_BREAK_PATTERN),
        lambda paragraphs: paragraphs[pmod("lot", size(paragraphs))],
    )
    sampled_df = with_pushdown_barrier(
        texts_df.where(col("lot").isin(sampled_hashes)).select(
            "lot", paragraph.alias("paragraph")
        )
    )
    known_ngrams = array_intersect(
        _extract_ngrams(col("paragraph")), typed_literal(vocabulary, "array<string>")
    )
    background_df = sampled_df.where(
        ~_is_candidate(col("paragraph"), templates, MIN_TEMPLATE_COVERAGE)
    )
    return [
        ngrams
        for _, ngrams in sorted(
            background_df.select("lot", known_ngrams).distinct().collect()
        )
    ] or [[]]


def _generate_notices(
    names: PhrasesByFamily, clauses: PhrasesByFamily
) -> Iterator[tuple[str, str, bool]]:
    """Yield (family, text, held_out) for each name and clause in each of its formats, holding out every fourth format."""
    for phrases, formats in (
        (names, notices.NAME_FORMATS),
        (clauses, notices.CLAUSE_FORMATS * 3),
    ):
        for family, (index, fmt) in product(phrases, enumerate(formats)):
            yield from (
                (family, fmt.format(phrase), index % 4 == 3)
                for phrase in phrases[family]
            )


def _fit_calibration(held_out_df: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and the bias of class 0 (unknown) to minimise log loss with label smoothing."""
    grid = [
        {"temperature": temperature, "bias": bias}
        for temperature, bias in product(_TEMPERATURES, _UNKNOWN_BIASES)
    ]
    trials_df = held_out_df.select(
        "label",
        vector_to_array(col("rawPrediction")).alias("raw"),
        inline(typed_literal(grid, "array<struct<temperature double, bias double>>")),
    ).withColumn(
        "logits",
        expr(
            "transform(raw, (logit, class) -> logit / temperature + if(class = 0, bias, 0))"
        ),
    )
    logits = col("logits")
    loss = log(_array_sum(transform(logits, lambda logit: exp(logit))))
    loss -= 0.99 * logits[col("label")] + 0.01 * _array_sum(logits) / size(logits)
    best = (
        trials_df.groupBy("temperature", "bias")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", *grid[0])
        .first()
    )
    return best.temperature, best.bias


def train_licence_model(
    docs: DataFrame,
    names: PhrasesByFamily = notices.LICENCE_NAMES,
    clauses: PhrasesByFamily = notices.LICENCE_CLAUSES,
    background_rows: int = 400,
) -> LicenceModel:
    """Train on licence names and clauses, with negative examples sampled from ``background_rows`` rows of ``docs``.

    Each notice is included both alone and mixed with background text, so common corpus words do not drive predictions.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *sorted({*names, *clauses})]
    templates = _build_templates(spark, names, clauses)
    notice_rows = [
        {"label": classes.index(family), "notice": notice, "held_out": held_out}
        for family, notice, held_out in _generate_notices(
            {**names, UNKNOWN: notices.OTHER_LICENCE_NAMES},
            {**clauses, UNKNOWN: notices.NEGATIVE_EXAMPLES},
        )
    ]
    ngrams_df = _create_literal_df(spark, notice_rows, "notice string").select(
        explode(_extract_ngrams(col("notice")))
    )
    vocabulary = sorted(ngram for (ngram,) in ngrams_df.distinct().collect())
    background = _sample_background_ngrams(docs, background_rows, templates, vocabulary)
    random_choice = random.Random(0).choice
    rows = [
        {**row, "prose": context}
        for row in notice_rows
        for context in ([], random_choice(background))
    ]
    rows += [
        {"label": 0, "notice": "", "prose": ngrams, "held_out": index % 4 == 3}
        for index, ngrams in enumerate(background)
    ]
    examples_df = _create_literal_df(
        spark, rows, "label int, notice string, prose array<string>, held_out boolean"
    )
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(
        examples_df.select(
            "label",
            "held_out",
            concat("prose", _extract_ngrams(col("notice"))).alias("grams"),
        )
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(features_df.where("NOT held_out"))
    temperature, bias = _fit_calibration(
        lr_model.transform(features_df.where("held_out"))
    )
    intercepts = [
        logit / temperature + bias * (label == 0)
        for label, logit in enumerate(lr_model.interceptVector)
    ]
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).round(4).tolist()
    return LicenceModel(classes, intercepts, dict(zip(vocabulary, weights)), templates)


def _classify(ngrams: Column, model: LicenceModel) -> Column:
    """Return the most likely class, its probability, and the coverage of its best-matching template."""
    weights = typed_literal(model.weights, "map<string, array<double>>")
    logits = aggregate(
        array_intersect(ngrams, map_keys(weights)),
        typed_literal(model.intercepts, "array<double>"),
        lambda acc, ngram: zip_with(
            acc, weights[ngram], lambda logit, weight: logit + weight
        ),
    )

    def build_prediction(logits: Column) -> Column:
        max_logit = array_max(logits)
        family = typed_literal(model.classes, "array<string>")[
            array_position(logits, max_logit) - 1
        ]
        templates = try_element_at(
            typed_literal(model.templates, "map<string, array<array<string>>>"), family
        )
        return struct(
            family.alias("predicted"),
            (
                exp(max_logit) / _array_sum(transform(logits, lambda logit: exp(logit)))
            ).alias("probability"),
            _max_template_coverage(templates, ngrams).alias("template_share"),
        )

    return let(logits, build_prediction)


def _resolve_licence(detected_notices: Column) -> Column:
    """Resolve a document's notices into a struct of ``licence`` and ``families`` by weighted vote."""

    def to_vote(notice: Column, index: Column) -> Column:
        is_eligible = notice.confirmed | (notice.predicted == UNKNOWN) & notice.has_name
        weight = (notice.probability / (index + 1)).alias("weight")
        return when(
            is_eligible,
            struct(
                notice.predicted.alias("family"),
                weight,
                notice.reserves.alias("reserves"),
            ),
        )

    def prefer_licence_grants(votes: Column) -> Column:
        grants = F.filter(votes, lambda vote: ~vote.reserves)
        return when(size(grants) > 0, grants).otherwise(votes)

    def aggregate_votes(votes: Column) -> Column:
        def build_sort_key(family: Column) -> Column:
            score = _array_sum(
                F.filter(votes, lambda vote: vote.family == family).weight
            )
            return struct((-score).alias("shortfall"), family.alias("family"))

        families = array_distinct(votes.family)
        fallback = when(size(detected_notices) > 0, UNKNOWN).otherwise("none")
        return struct(
            coalesce(
                array_min(transform(families, build_sort_key)).family, fallback
            ).alias("licence"),
            sort_array(array_remove(families, UNKNOWN)).alias("families"),
        )

    return let(
        let(
            F.filter(
                transform(detected_notices, to_vote), lambda vote: vote.isNotNull()
            ),
            prefer_licence_grants,
        ),
        aggregate_votes,
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_template_coverage: float = MIN_TEMPLATE_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``licence``, all confirmed ``families``, and the detected ``notices`` for each document.

    A paragraph is a notice if it contains a licence keyword, or if it covers at least ``min_template_coverage`` of
    any template and is classified into a known family. Multi-licence paragraphs are split into separate notices,
    and negated licence mentions are ignored. Each notice includes its 1-based paragraph number, the predicted class,
    its probability, the best template coverage, and a ``confirmed`` flag set when a known family meets both thresholds.

    ``licence`` is the highest-scoring family, with ties broken by name. The n-th notice contributes 1/n of its
    probability, since a document states its own licence before mentioning others. A notice that names a licence
    outside the known families counts towards 'unknown', and 'All rights reserved' counts only if nothing else does.
    The licence is 'unknown' if no notice counts, and 'none' if there are no notices, as with null or empty text.
    Rows are processed independently, other columns are dropped, and empty input produces empty output.
    """

    def is_candidate(text: Column) -> Column:
        return _is_candidate(text, model.templates, min_template_coverage)

    def classify_notice(text: Column, paragraph_no: Column) -> Column:
        def build_notice(prediction: Column) -> Column:
            meets_thresholds = (prediction.probability >= min_probability) & (
                prediction.template_share >= min_template_coverage
            )
            notice = struct(
                prediction.probability.alias("probability"),
                paragraph_no.alias("paragraph_no"),
                prediction.predicted.alias("predicted"),
                prediction.template_share.alias("template_share"),
                (meets_thresholds & (prediction.predicted != UNKNOWN)).alias(
                    "confirmed"
                ),
                text.rlike(notices.GENERIC_NAME_PATTERN).alias("has_name"),
                (
                    (prediction.predicted == "proprietary")
                    & text.rlike(notices.RIGHTS_RESERVED_PATTERN)
                ).alias("reserves"),
            )
            return when(
                (prediction.predicted != UNKNOWN) | _has_licence_keyword(text), notice
            )

        return let(
            let(_extract_ngrams(text), lambda ngrams: _classify(ngrams, model)),
            build_notice,
        )

    def extract_notices(paragraph: Column) -> Column:
        cleaned = regexp_replace(
            paragraph.text, notices.NEGATION_PATTERN, "not licensed"
        )
        segments = F.filter(split(cleaned, notices.CONJUNCTION_PATTERN), is_candidate)
        return transform(segments, lambda text: classify_notice(text, paragraph.number))

    paragraphs = transform(
        split("text", _PARAGRAPH_BREAK_PATTERN),
        lambda text, index: struct(text.alias("text"), (index + 1).alias("number")),
    )
    candidates = F.filter(paragraphs, lambda paragraph: is_candidate(paragraph.text))
    detected_notices = F.filter(
        flatten(transform(candidates, extract_notices)),
        lambda notice: notice.isNotNull(),
    )
    scanned_df = with_pushdown_barrier(
        select_ids_and_texts(docs).select("doc_id", detected_notices.alias("notices"))
    )
    return scanned_df.withColumn("judged", _resolve_licence(col("notices"))).select(
        "doc_id", "judged.*", "notices"
    )
