"""Queries that run the corpus operators with production settings on a directory of tables."""

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from billwright.llm import (
    byte_pairs,
    jaccard,
    licences,
    main_text,
    mixing,
    quality,
    rule_ensemble,
    search,
    token_files,
    toxicity,
)
from billwright.llm.corpus import read_table
from billwright.sources.storage import scratch_folder

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), volume=1.0, max_epochs=3)


def get_reference_sql(query_name: str) -> str:
    """Return the query's reference DuckDB SQL, which runs on views of the tables and assumes unique IDs."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Return true for the 20% of documents in the holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, source, "labels").where(~is_held_out())


def byte_pair_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """BPE-encode and decode every document, returning SHA-256 digests of the token IDs and the decoded text."""
    return byte_pairs.encode(
        read_table(spark, source, "documents"), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document."""
    docs = read_table(spark, source, "documents")
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, read_training_labels(spark, source))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("matches").alias("n_matches"),
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule, and whether it passes all rules."""
    base_failed = reduce(or_, (rule.on_columns() for rule in quality.BASE_RULES))
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess_quality(
        read_table(spark, source, "documents"), measures=metric_names
    )
    return assessed.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect each document's licence and return it with the notices that identify it."""
    docs = read_table(spark, source, "documents")
    return licences.scan_licences(docs, licences.train_licence_model(docs))


def token_file_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files with end-of-document ID 0, then read them back and checksum each one."""
    folder = output or scratch_folder(spark, "tokens").path
    token_files.write_token_files(
        read_table(spark, source, "documents"), folder, end_id=0
    )
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = main_text.extract_main_text(read_table(spark, source, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents with at least 90% Jaccard similarity over three-word shingles."""
    return jaccard.find_jaccard_groups(
        read_table(spark, source, "documents"), width=3, percent=90, count_links=False
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2, 1 and report each document's sampled words and shard assignments."""
    return mixing.Mix(read_table(spark, source, "documents"), MIX_CONFIG).report()


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a quality rule ensemble on the training labels and score every document."""
    docs = read_table(spark, source, "documents")
    ensemble = rule_ensemble.train_rule_ensemble(
        docs, read_training_labels(spark, source)
    )
    return rule_ensemble.score_quality(docs, ensemble).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        "main_fault",
    )


def benchmark_search(spark: SparkSession, source: str) -> DataFrame:
    """Index all documents and return the top 20 BM25 matches per benchmark item, to check for contamination."""
    docs = read_table(spark, source, "documents")
    benchmark_items = read_table(spark, source, "benchmark")
    index = search.write_index(docs, scratch_folder(spark, "index").path)
    queries = benchmark_items.selectExpr("item_id AS query_id", "text")
    results = search.search(
        index, docs, queries, top=20, ranking=search.Bm25(k1_tenths=12, b_percent=25)
    )
    return results.withColumnRenamed("query_id", "item_id")
