"""BM25 search matches brute-force scoring, and its score upper bounds prune most documents."""

import math
import random
import re
from collections import Counter

import pytest

from billwright.errors import InputError
from billwright.llm.search import (
    TERM_PATTERN,
    BlockSearch,
    Bm25,
    SearchIndex,
    search,
    compute_term_weights,
    write_index,
)
from billwright.llm.signatures import BloomConfig
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

RANKING = Bm25(k1_tenths=12, b_percent=25)
RNG = random.Random(13)
TEXTS = [generate_text(RNG, RNG.choice([3, 30, 300])) for _ in range(400)]
DOCS = make_edge_case_rows(
    *TEXTS, *[TEXTS[1]] * 150, "KA-Lo_mi Étoile 42", "étoile " * 700, "ka " * 70_000
)
QUERIES = [
    *enumerate(" ".join(text.split()[:12]) for text in TEXTS[:20]),
    (20, "ka KA ka,lo"),
    (21, "Étoile"),
    (21, "étoile 42"),
    (None, "漢字 📦"),
    (23, None),
    (24, "?!"),
    (25, "unheard"),
]


def extract_terms(text):
    return [term.encode().lower() for term in re.findall(TERM_PATTERN, text or "")]


def compute_expected_scores(query):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in DOCS
        if extract_terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    idfs = (
        (term, math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        for term in extract_terms(query)
    )
    weights = [(term, math.floor(1000 * idf)) for term, idf in idfs]
    for doc_id, term_freqs in doc_term_freqs:
        length_norm = 12 * (75 + 25 * term_freqs.total() * n_docs // n_terms)
        yield doc_id, sum(
            weight
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term, weight in weights
        )


@pytest.fixture(scope="module")
def expected():
    def get_top_results(query):
        return sorted(
            compute_expected_scores(query),
            key=lambda row: (-row[1], row[0] is not None, row[0] or 0),
        )[:5]

    ranked = (
        (query_id, rank, *row)
        for query_id, text in QUERIES
        for rank, row in enumerate(get_top_results(text), 1)
    )
    return sort_rows(row for row in ranked if row[-1] > 0)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    write_index(create_corpus_df(spark, DOCS), index_dir)
    return SearchIndex(spark, index_dir)


def create_query_df(spark, rows):
    return create_corpus_df(spark, rows).withColumnRenamed("doc_id", "query_id")


def test_results_match_brute_force_scoring(spark, index, expected):
    results_df = search(
        index,
        create_corpus_df(spark, DOCS),
        create_query_df(spark, QUERIES),
        top=5,
        ranking=RANKING,
    )
    assert sort_rows(results_df.collect()) == expected


def test_saturated_bloom_filters_and_small_blocks_do_not_change_results(
    spark, tmp_path, expected
):
    docs_df = create_corpus_df(spark, DOCS[::-1], partitions=5)
    saturated_index = write_index(
        docs_df, str(tmp_path), BloomConfig(bits_per_key=1, probes=2)
    )
    results_df = search(
        saturated_index,
        docs_df,
        create_query_df(spark, QUERIES),
        5,
        RANKING,
        block_terms=100,
        seeds_per_result=1,
    )
    assert sort_rows(results_df.collect()) == expected


def test_segmented_index_ranks_like_single_index(spark, tmp_path, expected):
    # Duplicates of one text span two segments, and one segment is empty.
    segments = {
        str(tmp_path / name): rows
        for name, rows in {"old": DOCS[:470], "none": [], "new": DOCS[470:]}.items()
    }
    for index_dir, rows in segments.items():
        write_index(create_corpus_df(spark, rows), index_dir)
    results_df = search(
        SearchIndex(spark, *segments),
        create_corpus_df(spark, DOCS),
        create_query_df(spark, QUERIES),
        5,
        RANKING,
    )
    assert sort_rows(results_df.collect()) == expected
    write_index(
        create_corpus_df(spark, []), str(tmp_path / "other"), BloomConfig(probes=2)
    )
    with pytest.raises(InputError, match="same Bloom settings"):
        SearchIndex(spark, *segments, str(tmp_path / "other"))


def test_upper_bounds_never_underestimate_and_prune_most_documents(spark, index):
    queries_df = spark.createDataFrame(QUERIES[2:8], "query_no long, text string")
    block_search = BlockSearch(
        index,
        create_corpus_df(spark, DOCS),
        compute_term_weights(index, queries_df),
        RANKING,
    )
    upper_bounds = {
        row[:2]: row.bound for row in block_search.bounds({}).orderBy("bound").collect()
    }
    for query_no, text in QUERIES[2:8]:
        assert all(
            upper_bounds.get((query_no, doc_id), 0) >= score
            for doc_id, score in compute_expected_scores(text)
        )
    assert (
        block_search.bounds(block_search.floors(top=5, seeds=15))
        .where("doc_id < 400")
        .count()
        < 0.05 * 400 * 6
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ?! ")]])
def test_tables_without_terms(spark, index, tmp_path, rows):
    no_terms_df = create_corpus_df(spark, rows)
    results_df = search(
        write_index(no_terms_df, str(tmp_path)),
        no_terms_df,
        create_query_df(spark, QUERIES),
    )
    assert results_df.isEmpty() and results_df.columns == [
        "query_id",
        "rank",
        "doc_id",
        "score",
    ]
    assert search(
        index, create_corpus_df(spark, DOCS), create_query_df(spark, rows)
    ).isEmpty()
