"""Toxicity scoring with fuzzy lexicon matching and context-dependent match weights.

Training uses labelled texts to learn which terms indicate abuse, the weight of a match at each edit
distance, and the mapping from a text's matches to a probability. Scoring depends only on the text.
"""

import math
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from billwright.llm.batches import (
    MEBIBYTE,
    Words,
    split_batches,
    texts_to_bytes,
    split_bytes,
    iter_slice_bounds,
    lengths_to_offsets,
    split_words,
)
from billwright.llm.corpus import select_ids_and_texts, broadcast_model, text_or_empty
from billwright.llm.lexicon import MAX_EDITS, MAX_TERM_LETTERS, Lexicon
from billwright.operators.grouping import first_per_key
from billwright.sources.storage import materialize

_MAX_BATCH_BYTES = 8 * MEBIBYTE
_MAX_BATCH_TERMS = 2048
_SEPARATORS = b",;:?/|()[]{}"
_SEPARATOR_TO_SPACE_TABLE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
_PUNCTUATION = string.punctuation + "“”„‘’«»‹›¿¡…–—"
# Undo common filter evasion: leetspeak substitutions and characters inserted between letters.
_DEOBFUSCATION_TABLE = str.maketrans(
    "013457@$!", "oieastasi", ".*_-\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"
)
# Delimiters that join two words rather than replace a letter, as in "fool—really" or "fool!Leave".
_WORD_SPLIT_PATTERN = r"[^\pL\pM\pN@$]+"
_OPENS_QUOTE = "^[\"'“„‘«‹]"
_CLOSES_QUOTE = "[\"'”“’»›][.!…]*$"

# Assumed precision of a marker (a term that indicates abuse), and the prior probability that a word is one.
_MARKER_PRECISION, _MARKER_PRIOR = 0.9, 0.001
# Prior match weight at each edit distance, before fitting on labelled data.
_EDIT_DECAY = 0.8 ** np.arange(MAX_EDITS + 1)
# Coefficients before calibration: intercept, total score, score density and maximum window score.
_PRIOR_COEFFICIENTS = (-3.0, 0.0, 6.0, 1.0)
_REPORTED_WEIGHT = 0.25
_MATCHES_TYPE = "array<struct<word_no long, term string, edits int, score double>>"


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to a match's score based on the surrounding words."""

    window: int = 20
    quoted: float = 0.15
    cue_window: int = 3
    mentioned: float = 0.3
    mention_cues: tuple[str, ...] = (
        "called",
        "calling",
        "said",
        "wrote",
        "word",
        "term",
        "insult",
        "slur",
    )
    addressed: float = 1.5
    address_cues: tuple[str, ...] = (
        "you",
        "your",
        "you're",
        "bist",
        "eres",
        "toi",
        "vous",
    )


def _deobfuscate(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the deobfuscated words and a mask of those that were neither all letters nor all digits."""
    is_mixed = pc.invert(pc.or_(pc.utf8_is_alpha(words), pc.utf8_is_digit(words)))
    deobfuscated = pa.array(
        [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in words.filter(is_mixed).to_pylist()
        ],
        words.type,
    )
    return pc.replace_with_mask(words, is_mixed, deobfuscated), is_mixed


class _TokenizedTexts(NamedTuple):
    """Words in raw (``written``) and normalized (``plain``: lowercased, punctuation trimmed, deobfuscated) form.

    A raw word with internal punctuation may be several words, so ``pieces`` holds their normalized codes too.
    """

    written: Words
    plain: Words
    pieces: pa.Array

    def spellings(self) -> Words:
        """Return all normalized words and their pieces, in no particular order."""
        has_pieces = (pc.list_value_length(self.pieces).to_numpy() > 0)[
            self.written.codes
        ]
        pieces = self.pieces.take(self.written.codes[has_pieces])
        rows = np.repeat(
            self.plain.rows[has_pieces], pc.list_value_length(pieces).to_numpy()
        )
        codes = np.append(self.plain.codes, pieces.flatten().to_numpy())
        return Words(self.plain.distinct, codes, np.append(self.plain.rows, rows))

    def heaviest(self, weights: np.ndarray) -> np.ndarray:
        """Return the highest-weighted normalized code among each word and its pieces, in text order."""
        codes = np.zeros(len(self.pieces), np.int32)
        codes[self.written.codes] = self.plain.codes
        parents = pc.list_parent_indices(self.pieces).to_numpy()
        pieces = self.pieces.flatten().to_numpy()
        for parent, piece in np.column_stack([parents, pieces])[
            weights[pieces] > 0
        ].tolist():
            codes[parent] = max(codes[parent], piece, key=weights.item)
        return codes[self.written.codes]


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    data, offsets = texts_to_bytes(texts)
    raw = split_words(
        split_bytes(_SEPARATOR_TO_SPACE_TABLE[data], offsets).view(pa.large_string()),
        any_space=True,
    )
    trimmed = pc.utf8_trim(pc.utf8_lower(raw.distinct), _PUNCTUATION)
    deobfuscated, is_mixed = _deobfuscate(trimmed)
    pieces = pc.split_pattern_regex(trimmed.filter(is_mixed), _WORD_SPLIT_PATTERN)
    counts = np.zeros(len(deobfuscated), np.int64)
    counts[is_mixed.to_numpy(zero_copy_only=False)] = pc.list_value_length(
        pieces
    ).to_numpy()
    encoded = pa.concat_arrays(
        [deobfuscated, _deobfuscate(pieces.flatten())[0]]
    ).dictionary_encode()
    normalized = Words(
        encoded.dictionary, encoded.indices.to_numpy()[raw.codes], raw.rows
    )
    return _TokenizedTexts(
        raw,
        normalized,
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), encoded.indices[len(deobfuscated) :]
        ),
    )


def _nearest_word_distances(
    words: Words, is_target: pa.Array, positions: np.ndarray, min_distance: int = 0
) -> tuple[np.ndarray, ...]:
    """Return distances to the previous and next target word in the same text, at least ``min_distance`` away."""
    targets = np.flatnonzero(is_target.to_numpy(zero_copy_only=False)[words.codes])
    rows = np.append(words.rows[targets], -1)
    padded = np.append(targets, 0)
    nearest = targets.searchsorted(
        positions - min_distance, "right"
    ) - 1, targets.searchsorted(positions + min_distance)
    return tuple(
        np.where(
            rows[idx] == words.rows[positions], abs(padded[idx] - positions), np.inf
        )
        for idx in nearest
    )


def _compute_context_factors(
    raw: Words, normalized: Words, positions: np.ndarray, context: ContextWeights
) -> np.ndarray:
    opens_quote, closes_quote = (
        pc.match_substring_regex(raw.distinct, pattern)
        for pattern in (_OPENS_QUOTE, _CLOSES_QUOTE)
    )
    since_opening = _nearest_word_distances(raw, opens_quote, positions)[0]
    since_closing = _nearest_word_distances(raw, closes_quote, positions, 1)[0]
    until_closing = _nearest_word_distances(raw, closes_quote, positions)[1]
    quoted = (since_opening < since_closing) & (
        np.maximum(since_opening, until_closing) <= context.window
    )
    mentioned, addressed = (
        _nearest_word_distances(
            normalized,
            pc.is_in(normalized.distinct, pa.array(cues, pa.string())),
            positions,
            1,
        )[0]
        <= context.cue_window
        for cues in (context.mention_cues, context.address_cues)
    )
    return np.select(
        [quoted, mentioned, addressed],
        [context.quoted, context.mentioned, context.addressed],
        1.0,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _max_edit_distance(term: str) -> int:
    return 0 if len(term) > MAX_TERM_LETTERS else (len(term) >= 5) + (len(term) >= 7)


class ToxicityResult(NamedTuple):
    features: np.ndarray
    scores: np.ndarray
    matches: pa.Array


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier. ``weights`` has one row per term and one column per edit distance."""

    lexicon: Lexicon
    weights: np.ndarray
    context: ContextWeights = ContextWeights()
    coefficients: Sequence[float] = _PRIOR_COEFFICIENTS

    @classmethod
    def from_terms(
        cls, terms: Iterable[str], context: ContextWeights = ContextWeights()
    ) -> "ToxicityModel":
        """Build an untrained model. Terms of 5 or 6 letters allow one edit, and terms of 7 to 29 allow two."""
        lexicon = Lexicon({term.lower(): _max_edit_distance(term) for term in terms})
        return cls(lexicon, np.tile(_EDIT_DECAY, (len(lexicon.terms), 1)), context)

    def assess(self, texts: pa.Array) -> ToxicityResult:
        tokenized = _tokenize(texts)
        raw, normalized, _ = tokenized
        word_weights, (term_ids, edits) = np.zeros(len(normalized.distinct)), np.zeros(
            (2, len(normalized.distinct)), np.int32
        )
        for term_id, hits, distances in self.lexicon.search(normalized.distinct):
            is_better = self.weights[term_id, distances] > word_weights[hits]
            hits = hits[is_better]
            distances = distances[is_better]
            word_weights[hits], term_ids[hits], edits[hits] = (
                self.weights[term_id, distances],
                term_id,
                distances,
            )
        best_codes = tokenized.heaviest(word_weights)
        positions = np.flatnonzero((word_weights > 0)[best_codes])
        rows = normalized.rows[positions]
        codes = best_codes[positions]
        scores = word_weights[codes] * _compute_context_factors(
            raw, normalized, positions, self.context
        )

        starts = normalized.rows.searchsorted(np.arange(len(texts) + 1, dtype=np.int32))
        total_score = np.bincount(rows, scores, len(texts))
        max_window_score = np.zeros(len(texts))
        window_ends = positions.searchsorted(
            np.minimum(positions + 2 * self.context.window + 1, starts[rows + 1])
        )
        windows = np.column_stack([np.arange(len(positions)), window_ends]).ravel()
        np.maximum.at(
            max_window_score, rows, np.add.reduceat(np.append(scores, 0), windows)[::2]
        )
        density = 100 * total_score / (np.diff(starts) + 100)

        is_reported = word_weights[codes] >= _REPORTED_WEIGHT
        matches = pa.record_batch(
            {
                "word_no": positions[is_reported] - starts[rows[is_reported]] + 1,
                "term": pa.array(self.lexicon.terms, pa.string()).take(
                    term_ids[codes[is_reported]]
                ),
                "edits": edits[codes[is_reported]],
                "score": scores[is_reported],
            }
        )
        match_offsets = (
            rows[is_reported].searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        )
        features = np.column_stack(
            [np.ones(len(texts)), *np.log1p([total_score, density, max_window_score])]
        )
        return ToxicityResult(
            features,
            _sigmoid((features * self.coefficients).sum(1)),
            pa.ListArray.from_arrays(match_offsets, matches.to_struct_array()),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and high-weight ``matches`` with their word positions.

    Texts with no matches, including null or empty texts, get the model's base score. Rows, including duplicates,
    are scored independently without a shuffle. Other columns are dropped, and empty input produces an empty result.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
            _, scores, matches = model_bc.value.assess(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "matches": matches}
            )

    return select_ids_and_texts(docs).mapInArrow(
        score_batches, f"doc_id long, score double, matches {_MATCHES_TYPE}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below ``threshold``, preserving all columns."""
    model_bc = broadcast_model(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        results = (
            model_bc.value.assess(texts[start:end])
            for start, end in iter_slice_bounds(texts, _MAX_BATCH_BYTES)
        )
        return pa.chunked_array(
            [result.scores for result in results], pa.float64()
        ).combine_chunks()

    return docs.where(score(text_or_empty()) < threshold)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _toxicity_log_odds(n_toxic, n_clean, base_rate: float):
    """Return the log odds that a term indicates abuse, from toxic and clean document counts (columns or arrays)."""
    precision = base_rate + (1 - base_rate) * _MARKER_PRECISION
    evidence = n_toxic * math.log(precision / base_rate) + n_clean * math.log(
        (1 - precision) / (1 - base_rate)
    )
    return evidence + math.log(_MARKER_PRIOR)


def _find_candidate_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return the words associated with toxic texts, sorted so that adjacent terms share trie prefixes."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
            words = _tokenize(batch["text"]).spellings()
            rows, codes = _distinct_pairs(words.rows, words.codes)
            toxic = batch["toxic"].to_numpy()[rows]
            label_masks = {"toxic": toxic, "clean": 1 - toxic}
            sums = {
                name: np.bincount(codes, mask, len(words.distinct)).astype(int)
                for name, mask in label_masks.items()
            }
            yield pa.record_batch({"word": words.distinct.cast(pa.string()), **sums})

    counts = examples.mapInArrow(count_documents, "word string, toxic long, clean long")
    log_odds = _toxicity_log_odds(F.sum("toxic"), F.sum("clean"), base_rate)
    candidates = (
        counts.where(length("word").between(1, MAX_TERM_LETTERS))
        .groupBy("word")
        .agg(log_odds.alias("odds"))
        .where(col("odds") > math.log(_MARKER_PRIOR))
    )
    return sorted(candidates.select("word").toArrow()["word"].to_pylist())


def _fit_term_weights(
    examples: DataFrame, terms: list[str], base_rate: float
) -> Mapping[str, np.ndarray]:
    """Fit a match weight for each term and edit distance, dropping terms whose weights are all zero.

    The weight is the probability that the term, alone or with its fuzzy matches, indicates abuse,
    multiplied by the excess toxicity of texts that match at exactly that distance. If a term's fuzzy
    matches are ordinary words, only exact matches receive weight.
    """
    terms_bc = broadcast_model(examples.sparkSession, terms)
    distances = np.arange(MAX_EDITS + 1)
    shape = (2, 2, len(terms), len(distances))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, int)
        for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
            words = _tokenize(batch["text"]).spellings()
            codes, rows = _distinct_pairs(words.codes, words.rows)
            postings = pa.LargeListArray.from_arrays(
                codes.searchsorted(np.arange(len(words.distinct) + 1)), rows
            )
            for start in range(0, len(terms_bc.value), _MAX_BATCH_TERMS):
                term_slice = slice(start, start + _MAX_BATCH_TERMS)
                lexicon = Lexicon(
                    {
                        term: _max_edit_distance(term)
                        for term in terms_bc.value[term_slice]
                    }
                )
                distance_bitmasks = np.zeros((len(lexicon.terms), len(batch)), np.uint8)
                for term, hits, edits in lexicon.search(words.distinct):
                    for distance in set(edits.tolist()):
                        distance_bitmasks[
                            term,
                            postings.take(hits[edits == distance]).flatten().to_numpy(),
                        ] |= (
                            1 << distance
                        )
                for label in (0, 1):
                    bitmasks = distance_bitmasks[:, batch["toxic"].to_numpy() == label]
                    for distance in distances.tolist():
                        counts[0, label, term_slice, distance] += np.count_nonzero(
                            bitmasks & 1 << distance, axis=1
                        )
                        counts[1, label, term_slice, distance] += np.count_nonzero(
                            bitmasks & (2 << distance) - 1, axis=1
                        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "texts": counts[counts != 0]}
        )

    totals = (
        examples.mapInArrow(count_documents, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    (clean_at, toxic_at), (clean_within, toxic_within) = counts
    marker_probs = _sigmoid(_toxicity_log_odds(toxic_within, clean_within, base_rate))
    marker_probs = np.maximum.accumulate(marker_probs[:, ::-1], axis=1)[:, ::-1]
    excess = (toxic_at - clean_at * base_rate / (1 - base_rate) + _EDIT_DECAY) / (
        toxic_at + clean_at + 1
    )
    weights = (
        marker_probs
        * excess
        * (distances <= np.array([*map(_max_edit_distance, terms)]).reshape(-1, 1))
    )
    weights[(excess < 1 / 3) | (weights < 0.02)] = 0
    return {term: row for term, row in zip(terms, weights) if row.any()}


def _calibrate(
    model: ToxicityModel, examples: DataFrame, ridge: float = 0.1
) -> ToxicityModel:
    """Fit the coefficients by logistic regression. Regularization keeps them near the prior on small samples."""
    model_bc = broadcast_model(examples.sparkSession, model)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
            samples = np.column_stack(
                [batch["toxic"], model_bc.value.assess(batch["text"]).features]
            )
            yield pa.record_batch({"example": samples.tolist()})

    prior = np.array(_PRIOR_COEFFICIENTS)
    samples = sorted(
        row.example
        for row in examples.mapInArrow(
            extract_features, "example array<double>"
        ).collect()
    )
    matrix = np.array(samples).reshape(-1, 1 + len(prior))
    labels, features, coefficients = matrix[:, 0], matrix[:, 1:], prior

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (np.logaddexp(0, logits) - labels * logits).sum() + ridge / 2 * (
            (candidate - prior) ** 2
        ).sum()

    improvement = np.inf
    while improvement > 1e-9:
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + ridge * (coefficients - prior)
        step = np.linalg.solve(
            features.T * probs * (1 - probs) @ features + ridge * np.eye(len(prior)),
            gradient,
        )
        updated = min(
            (coefficients - step / 2**halvings for halvings in range(12)), key=loss
        )
        coefficients, improvement = updated, loss(coefficients) - loss(updated)
    return replace(model, coefficients=tuple(coefficients))


def _near_duplicate_hash(text_col: str) -> Column:
    """Return a MinHash shared by duplicates and most near-duplicates, to avoid overfitting to their rare words."""
    shingles = regexp_extract_all(text_col, lit(r"\s\S{8,}+(?:\s++\S++){2}"), 0)
    return coalesce(
        array_min(transform(shingles, lambda shingle: xxhash64(shingle))),
        xxhash64(text_col),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents, sampled from ``labels`` by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are ignored. Exact and near-duplicate texts
    are deduplicated, preferring a toxic example. About 80% of the texts are used to fit the lexicon, with every
    word associated with toxic texts as a candidate, and the rest are held out for calibration. With no
    examples, the model classifies every text as non-toxic.
    """
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"), col("toxic").cast("boolean").cast("long")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = (
        select_ids_and_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("hash", _near_duplicate_hash("text"))
    )
    deduplicated = first_per_key(
        first_per_key(labelled, ["doc_id"], ["text"]),
        ["hash"],
        [desc("toxic"), "doc_id"],
    )
    examples = materialize(
        deduplicated.select(
            "text", "toxic", (pmod("hash", lit(5)) == 0).alias("calibrates")
        )
    )
    n_toxic, n_examples = examples.agg(count_if(col("toxic") == 1), count("*")).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    train_examples = examples.where("NOT calibrates")
    weights = _fit_term_weights(
        train_examples, _find_candidate_terms(train_examples, base_rate), base_rate
    )
    lexicon = Lexicon(
        {term: int(np.flatnonzero(row)[-1]) for term, row in weights.items()}
    )
    model = ToxicityModel(
        lexicon, np.array([*weights.values()]).reshape(-1, MAX_EDITS + 1), context
    )
    return _calibrate(model, examples.where("calibrates"))
