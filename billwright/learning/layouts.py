"""Unsupervised clustering of invoices by layout, using k-means with cosine similarity on their sets of lines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    desc,
    explode,
    lit,
    pmod,
    size,
    sqrt,
    transform,
    xxhash64,
)

from billwright.learning.features import layout_tokens
from billwright.operators.grouping import first_per_key
from billwright.sources.storage import materialize

_HASH_BUCKETS = 2**12
_SEED = 7
_SEED_TRIALS = 8
# Vectors are summed as integer multiples of this unit, so the sums do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-20


def _init_centroids(
    layouts: DataFrame, num_clusters: int, sample_size: int
) -> np.ndarray:
    """Initialize centroids with greedy k-means++ on the ``sample_size`` files with the lowest ID hashes."""
    sample = layouts.orderBy(xxhash64("file_id"), "file_id").take(sample_size)
    vectors = np.zeros((len(sample), _HASH_BUCKETS), np.float32)
    for vector, row in zip(vectors, sample, strict=True):
        vector[row.slots] = len(row.slots) ** -0.5
    rng = np.random.default_rng(_SEED)
    distances = np.ones(len(sample))
    centroid_indices = []
    while len(centroid_indices) < num_clusters and distances.any():
        trials = rng.choice(len(sample), _SEED_TRIALS, p=distances / distances.sum())
        trial_distances = np.minimum(
            distances, (1 - vectors[trials] @ vectors.T).round(4).clip(0)
        )
        best_trial = trial_distances.sum(1).argmin()
        distances = trial_distances[best_trial]
        centroid_indices.append(trials[best_trial])
    return vectors[centroid_indices]


def _assign_clusters(layouts: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the cosine ``similarity`` to it."""

    @arrow_udf("cluster_id int, similarity double")
    def find_nearest_centroid(buckets: pa.Array) -> pa.Array:
        flat_buckets = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        dot_products = np.array(
            [
                np.add.reduceat(centroid[flat_buckets], np.cumsum(sizes) - sizes)
                for centroid in centroids
            ]
        )
        assignments = dot_products.argmax(0).astype(np.int32), dot_products.max(
            0
        ) / np.sqrt(sizes)
        return pa.StructArray.from_arrays(assignments, ["cluster_id", "similarity"])

    return layouts.select("*", find_nearest_centroid("slots").alias("nearest")).select(
        *layouts.columns, "nearest.*"
    )


def cluster_layouts(
    texts: DataFrame,
    num_clusters: int = 40,
    tolerance: float = 1e-3,
    init_sample_size: int = 2000,
) -> DataFrame:
    """Cluster texts by layout, returning ``file_id``, ``cluster_id`` and ``is_sample``.

    ``is_sample`` flags the file nearest to each centroid. Digits are masked. Centroids are updated over the
    full dataset until the relative improvement in total similarity is at most ``tolerance``. The result does
    not depend on the input partitioning.
    """
    buckets = transform(
        layout_tokens("text"), lambda line: pmod(F.hash(line), lit(_HASH_BUCKETS))
    )
    layouts = materialize(
        texts.select("file_id", array_distinct(buckets).alias("slots"))
    )
    centroids = _init_centroids(layouts, num_clusters, init_sample_size)
    if not len(centroids):
        return layouts.selectExpr("file_id", "0 AS cluster_id", "false AS is_sample")
    previous_objective, objective = -1.0, 0.0
    while objective > previous_objective * (1 + tolerance):
        weight = (
            (1 / sqrt(size("slots")) / _FIXED_POINT_UNIT).cast("bigint").alias("weight")
        )
        bucket_weights = _assign_clusters(layouts, centroids).select(
            "cluster_id", weight, explode("slots").alias("slot")
        )
        # Collects at most num_clusters * _HASH_BUCKETS rows to the driver, regardless of input size.
        cluster, bucket, total = map(
            np.asarray,
            bucket_weights.groupBy("cluster_id", "slot")
            .sum("weight")
            .toArrow()
            .columns,
        )
        sums = np.zeros(centroids.shape)
        sums[cluster, bucket] = total
        norms = np.linalg.norm(sums, axis=1)
        centroids = (sums[norms > 0] / norms[norms > 0, None]).astype(np.float32)
        previous_objective = objective
        objective = norms.sum()
    clustered = materialize(_assign_clusters(layouts, centroids).drop("slots"))
    samples = first_per_key(clustered, ["cluster_id"], [desc("similarity"), "file_id"])
    flagged = clustered.join(
        samples.selectExpr("file_id", "true AS is_sample"), "file_id", "left"
    )
    return flagged.selectExpr("file_id", "cluster_id", "is_sample IS TRUE AS is_sample")
