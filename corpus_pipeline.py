"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the input table folder. All stages but the
last pass through the columns of ``documents``, and any others, unchanged; the mixing stage adds each row's
shard and position. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from billwright.llm import byte_pairs, jaccard, mixing, quality, toxicity
from billwright.llm.corpus import read_table
from billwright.llm.queries import MIX_CONFIG, read_training_labels
from billwright.sources.storage import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality_rules(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the input table's texts and their training labels.

    Null or empty texts contain no toxic words and are kept. Duplicate rows get the same classification.
    """
    model = toxicity.train_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents with at least 80% Jaccard similarity on five-word shingles.

    Null or empty texts match no other document and are kept. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target source weights; a document sampled twice yields two rows.

    Each row is assigned a ``shard`` and a position in it (``place``), overwriting any existing columns with those
    names. Null or empty texts are never sampled, and a null source is treated as a separate source.
    """
    return mixing.Mix(docs, MIX_CONFIG).documents(placed=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` and add a SHA-256 digest of the decoded text.

    Null or empty texts yield no tokens. Of the other columns, only ``doc_id``, ``shard`` and ``place`` are kept.
    """
    shard_columns = [name for name in ("shard", "place") if name in docs.columns]
    tokenized = byte_pairs.encode(docs, round_trip=True, keep=shard_columns)
    return tokenized.selectExpr(
        "doc_id",
        *shard_columns,
        "n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
