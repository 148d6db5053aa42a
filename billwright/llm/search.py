"""Exact top-k BM25 search that uses Bloom signatures to prune documents before scoring.

The index stores a Bloom signature for every document and the document frequency of every term. Summing a query's
signature slices, weighted by term, gives an upper bound on each document's score. The documents with the highest
bounds are scored exactly, which sets a threshold that the k-th result must reach. Documents whose bound is below
the threshold are safely pruned; all others are scored exactly and ranked.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Scores are integers.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from billwright.errors import InputError
from billwright.llm.batches import (
    MEBIBYTE,
    Words,
    split_batches,
    texts_to_bytes,
    split_bytes,
    lengths_to_offsets,
    split_words,
)
from billwright.llm.corpus import select_ids_and_texts, broadcast_model, text_or_empty
from billwright.llm.signatures import LANE_WIDTH, BloomConfig, Lanes
from billwright.operators.grouping import (
    join_aggregate,
    running_total,
    top_per_key,
    union_all,
)
from billwright.sources.storage import Location, materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_METADATA_FILE = "index.json"
_LANES_SCHEMA = "doc_ids array<long>, lengths array<long>, slices binary"
_TERMS_SCHEMA = "term string, n_docs long"
_MAX_BATCH_BYTES = 4 * MEBIBYTE
# Number of cells of the (query terms x documents) matrix that a task holds in memory at a time.
_MAX_BATCH_CELLS = 2**21
_SALT_BUCKETS = 256
# Byte lookup table that lowercases A-Z and maps term delimiters to spaces.
_TERM_BYTE_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


class Bm25(NamedTuple):
    """The BM25 parameters k1 and b, scaled to integers."""

    k1_tenths: int = 12
    b_percent: int = 75

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / avg_length)``, scaled by 1000, for each document length."""
        relative_lengths = [
            self.b_percent * length * n_docs // n_terms for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


def _saturate_term_frequency(
    counts: np.ndarray | int, damping: np.ndarray
) -> np.ndarray:
    """Return the saturated BM25 term frequency in millionths. The result is non-decreasing in ``counts``."""
    return 10**9 * counts // np.maximum(1000 * counts + damping, 1)


class _Postings(NamedTuple):
    """Postings sorted by text, then code: ``words.distinct[codes[i]]`` occurs ``counts[i]`` times in text ``rows[i]``."""

    words: Words
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _build_postings(texts: pa.Array) -> _Postings:
    data, offsets = texts_to_bytes(texts)
    words = split_words(
        split_bytes(_TERM_BYTE_TABLE[data], offsets).view(pa.large_string())
    )
    pairs, counts = np.unique(
        words.rows.astype(np.int64) << 32 | words.codes, return_counts=True
    )
    return _Postings(
        words,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        counts,
        np.bincount(words.rows, minlength=len(texts)),
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        postings = _build_postings(batch["text"])
        n_docs = np.bincount(postings.codes, minlength=len(postings.words.distinct))
        yield pa.record_batch(
            {"term": postings.words.distinct.cast(pa.string()), "n_docs": n_docs}
        ).filter(n_docs > 0)


def _build_signature_lanes(texts: DataFrame, bloom: BloomConfig) -> DataFrame:
    """Build one row per lane, grouping documents of similar length to avoid oversized signatures."""

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
            postings = _build_postings(batch["text"])
            rows_by_length = np.argsort(postings.lengths, kind="stable")[
                np.count_nonzero(postings.lengths == 0) :
            ]
            slots = np.zeros(len(batch), np.int64)
            slots[rows_by_length] = np.arange(len(rows_by_length))
            lane_offsets = pa.array(
                [*range(0, len(rows_by_length), LANE_WIDTH), len(rows_by_length)],
                pa.int32(),
            )
            lanes = bloom.sign(
                slots[postings.rows],
                postings.words.hashes()[postings.codes],
                postings.counts,
                len(lane_offsets) - 1,
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        lane_offsets, batch["doc_id"].take(rows_by_length)
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        lane_offsets, postings.lengths[rows_by_length]
                    ),
                    "slices": split_bytes(
                        lanes.words.astype("<u8").view(np.uint8), 8 * lanes.offsets
                    ).cast(pa.binary()),
                }
            )

    return texts.mapInArrow(build_signatures, _LANES_SCHEMA)


class _QueryBlock(NamedTuple):
    """A block of queries in compressed sparse row (CSR) layout.

    Query ``i`` has the number ``numbers[i]``; its term ``codes`` and ``weights`` span ``offsets[i]:offsets[i + 1]``.
    """

    numbers: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    terms: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, weighted_terms: DataFrame) -> "_QueryBlock":
        table = (
            weighted_terms.select("query_no", "term", "weight")
            .toArrow()
            .sort_by("query_no")
        )
        query_nos, sizes = np.unique(table["query_no"].to_numpy(), return_counts=True)
        encoded_terms = (
            table["term"].combine_chunks().cast(pa.large_string()).dictionary_encode()
        )
        words = Words(
            encoded_terms.dictionary,
            encoded_terms.indices.to_numpy(),
            np.repeat(query_nos, sizes),
        )
        return cls(
            query_nos,
            lengths_to_offsets(sizes),
            words.codes,
            table["weight"].to_numpy(),
            words.distinct,
            words.hashes(),
        )

    def sums(self, tf_scores: np.ndarray) -> np.ndarray:
        """Reduce a (terms x documents) score matrix to a (queries x documents) matrix of weighted sums."""
        return np.add.reduceat(
            tf_scores[self.codes] * self.weights[:, None], self.offsets[:-1]
        )


def _top_k_per_query(scored: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per query, with their rank in ``place``.

    A salted first stage keeps any single task from receiving all of a query's rows.
    """
    order = [desc(column), asc("doc_id")]
    salted = scored.withColumn("salt", xxhash64("doc_id") % _SALT_BUCKETS)
    return top_per_key(
        top_per_key(salted, ["query_no", "salt"], order, k), ["query_no"], order, k
    )


def _read_metadata(home: Location) -> dict:
    if not (home / _METADATA_FILE).exists():
        raise InputError(f"There is no complete search index at {home}.")
    return json.loads((home / _METADATA_FILE).read_text())


class SearchIndex:
    """An index written by `write_index`, covering ``n_docs`` documents with ``n_terms`` term occurrences in total.

    Several folders can be opened as one index, which ranks exactly as if all their documents had been indexed
    together. This allows incremental indexing of a growing corpus. ``terms`` then has one row per term and folder.
    """

    def __init__(self, spark: SparkSession, folder: str, *more_folders: str):
        locations = [Location(spark, path) for path in (folder, *more_folders)]
        metadata = list(map(_read_metadata, locations))
        if any(entry["bloom"] != metadata[0]["bloom"] for entry in metadata):
            raise InputError(
                "Indexes can be opened as one only if they were written with the same Bloom settings."
            )
        self.bloom = BloomConfig(*metadata[0]["bloom"])
        self.n_docs, self.n_terms = (
            sum(entry[name] for entry in metadata) for name in ("n_docs", "n_terms")
        )
        self.lanes = union_all(
            *(
                (location / "lanes").read_parquet(_LANES_SCHEMA)
                for location in locations
            )
        )
        self.terms = union_all(
            *(
                (location / "terms").read_parquet(_TERMS_SCHEMA)
                for location in locations
            )
        )

    def weight(self, doc_frequency: Column) -> Column:
        """Return the inverse document frequency (IDF), scaled by 1000."""
        return floor(1000 * log((2 * self.n_docs + 2) / (2 * doc_frequency + 1)))


def write_index(
    docs: DataFrame, folder: str, bloom: BloomConfig = BloomConfig()
) -> SearchIndex:
    """Write a full-text index to a new folder and open it. The index works with any queries and `Bm25` parameters.

    Null texts and texts without terms are skipped, and other columns are ignored. Every row counts as a
    document, even with a null or duplicate id. ``bloom`` trades index size against the number of texts
    that a search reads; it does not affect results. The index cannot be opened until the write completes.
    """
    location = Location(docs.sparkSession, folder)
    texts = select_ids_and_texts(docs)
    # Keep row groups small: lane rows are large, and a reader holds a whole row group in memory.
    parquet_options = {
        "parquet.block.size": 16 * MEBIBYTE,
        "parquet.page.size.row.check.min": 1,
    }
    _build_signature_lanes(texts, bloom).write.options(**parquet_options).parquet(
        (location / "lanes").path
    )
    partial_counts = texts.select("text").mapInArrow(_count_documents, _TERMS_SCHEMA)
    partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs")).write.parquet(
        (location / "terms").path
    )
    lengths = (
        (location / "lanes")
        .read_parquet(_LANES_SCHEMA)
        .select(explode("lengths").alias("length"))
    )
    n_docs, n_terms = lengths.agg(count("*"), F.sum("length")).first()
    (location / _METADATA_FILE).write_text(
        json.dumps({"n_docs": n_docs, "n_terms": n_terms or 0, "bloom": bloom})
    )
    return SearchIndex(docs.sparkSession, folder)


class BlockSearch:
    """The search stages for one block of queries, given as ``query_no``, ``term`` and ``weight``."""

    def __init__(
        self,
        index: SearchIndex,
        docs: DataFrame,
        weighted_terms: DataFrame,
        ranking: Bm25,
    ):
        self._index = index
        self._texts = select_ids_and_texts(docs)
        self._ranking = ranking
        self._block = _QueryBlock.of(weighted_terms)
        self._shared = broadcast_model(docs.sparkSession, self._block)

    def bounds(self, thresholds: dict[int, int], best: int | None = None) -> DataFrame:
        """Return ``query_no``, ``doc_id`` and each upper ``bound`` that reaches the query's threshold (default 1).

        If ``best`` is set, a task skips a document once it has seen that many higher or equal bounds for the query.
        """
        broadcast_block = self._shared
        bloom = self._index.bloom
        ranking = self._ranking
        corpus_totals = self._index.n_docs, self._index.n_terms
        query_thresholds = np.array(
            [thresholds.get(query_no, 1) for query_no in self._block.numbers.tolist()],
            np.int64,
        )
        lanes_per_chunk = max(
            _MAX_BATCH_CELLS // (LANE_WIDTH * len(self._block.codes)), 1
        )

        def compute_upper_bounds(rows: pa.RecordBatch) -> np.ndarray:
            block, (data, offsets) = broadcast_block.value, texts_to_bytes(
                rows["slices"]
            )
            is_occupied = (
                np.arange(LANE_WIDTH)
                < pc.list_value_length(rows["lengths"]).to_numpy()[:, None]
            ).ravel()
            lengths = np.zeros(len(is_occupied), np.int64)
            lengths[is_occupied] = rows["lengths"].flatten().to_numpy()
            damping = ranking.damping(lengths, *corpus_totals)
            prev_tier_bound = 0
            tf_bounds = np.zeros((len(block.terms), len(lengths)), np.int32)
            for max_count, term_indices, matches in bloom.tiers(
                Lanes(data.view("<u8"), offsets // 8), block.hashes
            ):
                tier_bound = _saturate_term_frequency(
                    np.minimum(max_count, lengths), damping
                ).astype(np.int32)
                tf_bounds[term_indices] += matches * (tier_bound - prev_tier_bound)
                prev_tier_bound = tier_bound
            return block.sums(tf_bounds)[:, is_occupied]

        def scan_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_bounds = np.zeros((len(query_thresholds), best or 0), np.int64)
            for batch in batches:
                for start in range(0, len(batch), lanes_per_chunk):
                    rows = batch.slice(start, lanes_per_chunk)
                    bounds = compute_upper_bounds(rows)
                    is_candidate = bounds >= query_thresholds[:, None]
                    if best:
                        is_candidate &= bounds > top_bounds[:, :1]
                        top_bounds = np.partition(
                            np.hstack([top_bounds, bounds]), -best
                        )[:, -best:]
                        is_candidate &= bounds >= top_bounds[:, :1]
                    query_indices, doc_indices = np.nonzero(is_candidate)
                    yield pa.record_batch(
                        {
                            "query_no": broadcast_block.value.numbers[query_indices],
                            "doc_id": rows["doc_ids"].flatten().take(doc_indices),
                            "bound": bounds[is_candidate],
                        }
                    )

        return self._index.lanes.mapInArrow(
            scan_lanes, "query_no long, doc_id long, bound long"
        )

    def scores(self, candidates: DataFrame) -> DataFrame:
        """Return ``query_no``, ``doc_id`` and the exact ``score``, if positive, of every row with a candidate's id."""
        broadcast_block = self._shared
        ranking = self._ranking
        corpus_totals = (self._index.n_docs, self._index.n_terms)
        texts_per_chunk = max(_MAX_BATCH_CELLS // len(self._block.codes), 1)

        def score_chunk(rows: pa.RecordBatch) -> pa.RecordBatch:
            block = broadcast_block.value
            postings = _build_postings(rows["text"])
            term_indices = (
                pc.index_in(postings.words.distinct, block.terms)
                .fill_null(-1)
                .to_numpy()[postings.codes]
            )
            in_query = term_indices >= 0
            damping = ranking.damping(postings.lengths, *corpus_totals)
            tf_scores = np.zeros((len(block.terms), len(rows)), np.int32)
            tf_scores[term_indices[in_query], postings.rows[in_query]] = (
                _saturate_term_frequency(
                    postings.counts[in_query], damping[postings.rows[in_query]]
                )
            )
            query_nos = rows["queries"].flatten().to_numpy()
            doc_indices = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows["queries"]).to_numpy()
            )
            scores = block.sums(tf_scores)[
                block.numbers.searchsorted(query_nos), doc_indices
            ]
            return pa.record_batch(
                {
                    "query_no": query_nos,
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "score": scores,
                }
            )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
                yield from (
                    score_chunk(batch.slice(start, texts_per_chunk))
                    for start in range(0, len(batch), texts_per_chunk)
                )

        # Materialize the candidates so Spark knows their size. If small, they are broadcast and no text is shuffled.
        join_key = struct("doc_id").alias("key")
        queries_by_doc = materialize(
            candidates.groupBy(join_key).agg(collect_set("query_no").alias("queries"))
        )
        texts = (
            self._texts.select(join_key, "doc_id", "text")
            .join(queries_by_doc, "key")
            .drop("key")
        )
        return texts.mapInArrow(
            score_batches, "query_no long, doc_id long, score long"
        ).where("score > 0")

    def floors(self, top: int, seeds: int) -> dict[int, int]:
        """Return each query's pruning threshold: the exact score at rank ``top`` among its seed documents.

        These are the ``seeds`` documents with the highest bounds. Queries with too few matching seeds are omitted.
        """
        seed_scores = self.scores(
            _top_k_per_query(self.bounds({}, best=seeds), "bound", seeds)
        )
        return dict(
            _top_k_per_query(seed_scores, "score", top)
            .where(col("place") == top)
            .select("query_no", "score")
            .collect()
        )


def compute_term_weights(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return ``query_no``, ``term`` and ``weight`` for each distinct query term that can contribute to a score."""
    lowercased = translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    terms = queries.select(
        "query_no",
        explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term"),
    )
    indexed_terms = materialize(terms.groupBy("query_no", "term").count()).join(
        index.terms, "term"
    )
    doc_frequencies = indexed_terms.groupBy("query_no", "term", "count").agg(
        F.sum("n_docs").alias("n_docs")
    )
    weight = (col("count") * index.weight(col("n_docs"))).alias("weight")
    return doc_frequencies.select("query_no", "term", weight).where("weight > 0")


def search(
    index: SearchIndex,
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    ranking: Bm25 = Bm25(),
    block_terms: int = 2**15,
    seeds_per_result: int = 3,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``doc_id`` and ``score`` of each query's ``top`` documents scoring above 0.

    ``docs`` are the rows that were indexed, and ``queries`` has ``query_id`` and ``text``; other columns are
    ignored. A term counts once per occurrence in the query. Ties are broken by ``doc_id``, nulls first. Every
    row is a separate document or query, even with a null or duplicate id. A null query, a query without terms
    and any query against an empty table return no results.

    Queries are broadcast in blocks of about ``block_terms`` terms, and each block scans the signatures and the
    texts twice. Neither ``block_terms`` nor ``seeds_per_result`` affects the result.
    """
    if min(top, block_terms, seeds_per_result) < 1:
        raise ValueError(
            "A search needs at least one result, one term per block and one seed per result."
        )
    numbered_queries = materialize(
        queries.select(
            "query_id",
            text_or_empty().alias("text"),
            monotonically_increasing_id().alias("query_no"),
        )
    )
    terms = materialize(compute_term_weights(index, numbered_queries))
    term_counts = terms.groupBy(lit(True).alias("all"), "query_no").count()
    query_offsets = running_total(
        term_counts, ["all"], ["query_no"], {"start": "count"}
    )
    blocks = materialize(
        query_offsets.selectExpr("query_no", f"start DIV {block_terms} AS block")
    )

    block_results = [
        numbered_queries.limit(0).selectExpr(
            "query_no", "0 AS place", "0L AS doc_id", "0L AS score"
        )
    ]
    for (block_no,) in blocks.select("block").distinct().collect():
        terms_in_block = terms.join(
            blocks.where(col("block") == block_no), "query_no", "left_semi"
        )
        block_search = BlockSearch(index, docs, terms_in_block, ranking)
        candidates = block_search.bounds(
            block_search.floors(top, seeds_per_result * top)
        )
        block_results.append(
            materialize(_top_k_per_query(block_search.scores(candidates), "score", top))
        )
    results = join_aggregate(
        union_all(*block_results), numbered_queries.drop("text"), ["query_no"]
    )
    return results.selectExpr("query_id", "place AS rank", "doc_id", "score")
