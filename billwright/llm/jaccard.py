"""Exact Jaccard self-join of document shingle sets using prefix trees, and its connected components.

1. Shingles are sorted in a global order, rarest first, and identical sets are deduplicated.
2. Prefix filtering: the first common shingle of two similar sets appears in both prefixes. Sets that share
   a prefix shingle are grouped under the lowest set number (the leader), so each set is shuffled once per
   leader rather than once per shingle.
3. Each leader's group is joined using prefix trees, in tiles of bounded size; see `billwright.llm.tiles`.

Shingles are compared by 54-bit hashes, and sets by 128-bit digests.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnull,
    lag,
    lead,
    log2,
    monotonically_increasing_id,
    struct,
)

from billwright.llm.batches import split_batches, lengths_to_offsets
from billwright.llm.corpus import (
    deduplicate_by_row_key,
    row_key,
    broadcast_model,
    text_or_empty,
)
from billwright.llm.prefix_tree import prefix_length
from billwright.llm.shingles import (
    LEVEL_SHIFT,
    MAX_LEVEL,
    GlobalOrder,
    build_shingle_sets,
)
from billwright.llm.tiles import MAX_BATCH_BYTES, TileJoin
from billwright.operators.grouping import (
    deduplicate_by_key,
    first_per_key,
    join_aggregate,
)
from billwright.sources.storage import materialize

_MAX_FREQUENT_SHINGLES = 2**19


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets([*map(len, arrays)]), pa.int32()),
        np.concatenate(arrays),
    )


def _compute_global_order(texts_df: DataFrame, width: int) -> GlobalOrder:
    """Bucket shingles into log-frequency levels, keeping as many top levels as fit in a bounded lookup table.

    All texts are scanned, but each batch emits only the shingles found in more than one of its texts. This
    avoids shuffling the long tail of rare shingles without missing the frequent ones.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            keys, counts = np.unique(
                np.concatenate(build_shingle_sets(batch["text"].unique(), width)),
                return_counts=True,
            )
            yield pa.record_batch(
                {"shingle": keys[counts > 1], "texts": counts[counts > 1]}
            )

    counts_df = texts_df.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, texts long"
    )
    levels_df = materialize(
        counts_df.groupBy("shingle").agg(floor(log2(F.sum("texts"))).alias("level"))
    )
    sizes = dict(sorted(levels_df.groupBy("level").count().collect(), reverse=True))
    top_levels = [
        level
        for level, total in zip(sizes, accumulate(sizes.values()))
        if total <= _MAX_FREQUENT_SHINGLES
    ]
    frequent_shingles = (
        levels_df.where(col("level").isin(top_levels)).toArrow().sort_by("shingle")
    )
    levels = np.minimum(
        frequent_shingles["level"].to_numpy() - min(top_levels, default=0) + 1,
        MAX_LEVEL,
    )
    return GlobalOrder(frequent_shingles["shingle"].to_numpy(), levels.astype(np.int8))


def _compute_signatures(
    texts_df: DataFrame, order_broadcast: Broadcast, width: int, percent: int
) -> DataFrame:
    """Assign each row a ``set_no`` and compute the size, digest and prefix of its shingle set.

    Empty sets use the row key as their digest.
    """

    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            shingle_sets = order_broadcast.value.apply(
                build_shingle_sets(batch["text"], width)
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "size": [len(keys) for keys in shingle_sets],
                    "digest": [xxhash.xxh3_128_digest(keys) for keys in shingle_sets],
                    "prefix": _to_list_array(
                        [
                            keys[: prefix_length(len(keys), percent)]
                            for keys in shingle_sets
                        ]
                    ),
                }
            )

    signatures_df = texts_df.mapInArrow(
        compute_partition_signatures,
        "row_key binary, doc_id long, size long, digest binary, prefix array<long>",
    )
    return materialize(
        signatures_df.withColumn(
            "digest", expr("if(size = 0, row_key, digest)")
        ).withColumn("set_no", monotonically_increasing_id())
    )


def _build_group_members(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return one row per candidate set and group, with the group's leader and the set's prefix shingles in it."""
    entries_df = sets_df.select("set_no", "size", explode("prefix").alias("shingle"))
    is_frequent = col("shingle") >= 1 << LEVEL_SHIFT
    # Length filter: few sets share a rare shingle, so it is cheap to sort them and drop those with no similar-sized peer.
    size_window = Window.partitionBy("shingle").orderBy("size")
    size = col("size")
    prev_size = lag("size").over(size_window)
    next_size = lead("size").over(size_window)
    rare_df = (
        entries_df.where(~is_frequent)
        .withColumn(
            "has_peer",
            (100 * prev_size >= percent * size) | (100 * size >= percent * next_size),
        )
        .where("has_peer")
        .select(
            *entries_df.columns,
            F.min("set_no").over(Window.partitionBy("shingle")).alias("leader"),
        )
    )
    frequent_entries_df = entries_df.where(is_frequent)
    leaders_df = frequent_entries_df.groupBy("shingle").agg(
        F.min("set_no").alias("leader"), count("*").alias("sets")
    )
    frequent_df = join_aggregate(
        frequent_entries_df, leaders_df.where("sets > 1").drop("sets"), ["shingle"]
    )
    return materialize(
        rare_df.unionByName(frequent_df)
        .groupBy("leader", "set_no", "size")
        .agg(collect_list("shingle").alias("entries"))
    )


def _compute_groups(
    docs_df: DataFrame,
    width: int,
    percent: int,
    lane_limits: tuple[int, int],
    count_links: bool,
) -> DataFrame:
    """Compute the `find_jaccard_groups` result, plus the keys of each row and of its component's first row."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    texts_df = docs_df.select(
        row_key().alias("row_key"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    order_broadcast = broadcast_model(
        docs_df.sparkSession, _compute_global_order(texts_df, width)
    )
    signatures_df = _compute_signatures(texts_df, order_broadcast, width, percent)
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key", "set_no")
    exact_groups_df = materialize(
        signatures_df.groupBy("digest", "size")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .selectExpr("*", "first.set_no", "first.row_key")
    )
    tile_join = TileJoin(order_broadcast, width, percent, *lane_limits)
    # Including size in the key prevents column pruning from dropping it, so all consumers reuse one shuffle.
    sets_df = first_per_key(
        signatures_df.where("size > 0"), ["digest", "size"], [sort_key]
    )
    assignments_df = tile_join.place(_build_group_members(sets_df, percent))
    metadata_df = materialize(
        exact_groups_df.join(assignments_df, "set_no").select(
            "row_key", "set_no", "size", "copies", "groups"
        )
    )
    candidates_df = (
        deduplicate_by_key(texts_df.drop("doc_id"), ["row_key"])
        .join(metadata_df, "row_key")
        .drop("row_key")
    )

    if count_links:
        components_df, link_counts_df = tile_join.count_links(candidates_df)
        n_links = expr("if(size = 0, 0, copies - 1 + coalesce(n_links, 0))")
        exact_groups_df = exact_groups_df.join(
            link_counts_df, "set_no", "left"
        ).withColumn("n_links", n_links)
    else:
        components_df = tile_join.connect(candidates_df)
    labeled_df = exact_groups_df.join(components_df, "set_no", "left").withColumn(
        "component", coalesce("component", "set_no")
    )
    representatives_df = labeled_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    count_columns = ["n_links"] if count_links else []
    lookup_df = join_aggregate(
        labeled_df.select("digest", "component", *count_columns),
        representatives_df,
        ["component"],
    )
    return signatures_df.join(lookup_df, "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        *count_columns,
        "row_key",
        "first.row_key AS first_key",
    )


def find_jaccard_groups(
    docs_df: DataFrame,
    width: int = 5,
    percent: int = 80,
    lane_sets: int = 256,
    lane_shingles: int = 2**19,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row, plus ``n_links`` if ``count_links`` is set.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and converted to a set of ``width``-word
    shingles; a shorter text forms a single shingle. Two rows are linked when their Jaccard similarity is at
    least ``percent`` / 100, and ``component_id`` is the minimum id in the connected component. Null or blank
    texts are never linked. Each row is treated as a separate document, even if its id is null or duplicated.
    Other columns are dropped, and empty input gives empty output. ``lane_sets`` and ``lane_shingles`` bound
    per-task memory and do not affect the result.

    Counting links is quadratic in the size of a near-duplicate cluster. Disabling ``count_links`` produces
    the same components in linear time.
    """
    return _compute_groups(
        docs_df, width, percent, (lane_sets, lane_shingles), count_links
    ).drop("row_key", "first_key")


def drop_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    percent: int = 80,
    lane_sets: int = 256,
    lane_shingles: int = 2**19,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each `find_jaccard_groups` component, with all its columns.

    Rows with the same id and text are deduplicated even if the text is blank.
    """
    groups_df = _compute_groups(
        docs_df, width, percent, (lane_sets, lane_shingles), count_links=False
    )
    representatives_df = groups_df.where("row_key = first_key").select("row_key")
    return (
        deduplicate_by_row_key(docs_df)
        .join(representatives_df, "row_key", "left_semi")
        .select("row.*")
    )
