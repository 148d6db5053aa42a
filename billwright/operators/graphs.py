"""Connected components and root finding, with an iteration count logarithmic in the path length.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from billwright.operators.grouping import join_aggregate, union_all
from billwright.sources.storage import materialize

_HOPS_PER_PASS = 3


def _contract_in_tasks(edges: DataFrame, batches_at_once: int) -> DataFrame:
    """Contract each partition's edges into star graphs, shortening paths while preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, batches_at_once)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("node", "parent") for batch in buffered]
            )
            nodes = endpoints.unique().sort()
            src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            labels = np.arange(len(nodes))
            while (labels[src] != labels[dst]).any():
                min_labels, max_labels = np.sort([labels[src], labels[dst]], axis=0)
                np.minimum.at(labels, max_labels, min_labels)
                while (labels != labels[labels]).any():
                    labels = labels[labels]
            star_edges = pa.record_batch({"node": nodes, "parent": nodes.take(labels)})
            yield star_edges.filter(labels != np.arange(len(nodes)))

    # Sorting makes task retries deterministic, so output from different attempts can be safely combined.
    sorted_edges = edges.hint("rebalance", "parent").sortWithinPartitions(
        "parent", "node"
    )
    return sorted_edges.mapInArrow(contract_partition, edges.schema).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    ancestors = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_aggregate(edges, ancestors, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    return join_aggregate(edges, _min_parents(edges), ["node"]).selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("posexplode(array(parent, node)) AS (points_up, node)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_up").alias("parents"), count("*").alias("edges")
    )
    return degrees.where("parents > 0 AND edges > 1").isEmpty()


def connected_components(links: DataFrame, batches_at_once: int = 100) -> DataFrame:
    """Label each ``node`` of an edge list with its ``component``, the smallest node connected to it.

    The smallest node of each component is omitted. Implements the alternating algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), with a partition-local contraction
    that buffers at most ``batches_at_once`` Arrow batches.
    """
    pairs = (
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges = materialize(_contract_in_tasks(pairs, batches_at_once))
    while not _is_star_forest(edges):
        edges = materialize(
            _contract_in_tasks(_small_star(_large_star(edges)), batches_at_once)
        )
    return edges.withColumnRenamed("parent", "component")


def find_roots(links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for a (node, parent) table with one row per node.

    Nodes whose path leads into a cycle are omitted. Uses pointer jumping: in each iteration, unresolved
    nodes follow the previous iteration's pointers, which multiplies the distance covered.
    """
    pointers = links.toDF("node", "root").selectExpr(
        "*", "1L AS depth", "false AS finished"
    )
    unresolved = pointers
    resolved = []
    depth_limit = 1
    while True:
        next_hops = pointers.selectExpr(
            "node AS root", "struct(root, depth, finished) AS onward"
        )
        for _ in range(_HOPS_PER_PASS):
            unresolved = unresolved.join(next_hops, "root", "left").selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.finished, true) AS finished",
            )
        updated = materialize(unresolved)
        pointers = union_all(updated, *resolved)
        unresolved = updated.where("NOT finished")
        resolved.append(updated.where("finished"))
        depth_limit *= _HOPS_PER_PASS + 1
        # All paths shorter than `depth_limit` are resolved. A longer path must include a node at depth
        # `depth_limit - 1`, so if there is none, every unresolved node leads into a cycle.
        if resolved[-1].where(col("depth") == depth_limit - 1).isEmpty():
            return union_all(*resolved).drop("finished")
