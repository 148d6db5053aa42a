"""Set similarity join over arbitrarily large candidate groups, processed in tiles of bounded size.

Each group is hash-partitioned into lanes, and a tile is a pair of lanes: a task builds a prefix tree from one
and probes it with the other. Tasks return link counts and spanning star graphs instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from billwright.llm.batches import MEBIBYTE, split_batches
from billwright.llm.prefix_tree import PrefixTree, renumber
from billwright.llm.shingles import GlobalOrder, build_shingle_sets
from billwright.operators.graphs import connected_components
from billwright.operators.grouping import join_aggregate
from billwright.sources.storage import materialize

MAX_BATCH_BYTES = 4 * MEBIBYTE
# During the lane self-join pass, one in this many members is also replicated to another lane of its group.
_MEMBERS_PER_VISITOR = 4
_TILE_KEY_COLUMNS = ("leader", "tree_lane", "probe_lane")
_LINKS_SCHEMA = pa.schema(
    {"set_no": pa.int64(), "hub": pa.int64(), "n_links": pa.int64()}
)


class _Member(NamedTuple):
    set_no: int
    lane: int
    copies: int
    entries: np.ndarray
    shingles: np.ndarray


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], order: GlobalOrder, width: int
) -> Iterator[tuple[tuple[int, int, int], _Member]]:
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEY_COLUMNS))
        scalar_columns = (
            batch[name].to_pylist() for name in ("set_no", "lane", "copies")
        )
        entries = (row.values.to_numpy() for row in batch["entries"])
        yield from zip(
            tile_keys,
            map(
                _Member,
                *scalar_columns,
                entries,
                order.apply(build_shingle_sets(batch["text"], width)),
            ),
        )


def _join_tile(
    members: list[_Member],
    tree_lane: int,
    probe_lane: int,
    threshold_percent: int,
    once: bool,
) -> Iterator[dict]:
    """For each linked set in a tile, yield the lowest set number in its component and its linked document count."""
    set_nos, lanes, copies = np.array([member[:3] for member in members]).T
    build_indices = np.flatnonzero(lanes == tree_lane)
    probe_indices = np.flatnonzero(lanes == probe_lane)
    if not len(build_indices) or not len(probe_indices):
        return
    sets, shingles = renumber([member.shingles for member in members])
    is_entry = np.isin(shingles, np.concatenate([member.entries for member in members]))
    hubs = set_nos.copy()
    n_links = np.zeros(len(members), int)
    for position, matches, first_shared in PrefixTree(
        sets.take(build_indices), len(shingles)
    ).search(sets.take(probe_indices), threshold_percent):
        node = build_indices[position]
        neighbors = probe_indices[matches[is_entry[first_shared]] if once else matches]
        if tree_lane == probe_lane:
            neighbors = neighbors[neighbors > node]
        n_links[node] += copies[neighbors].sum()
        n_links[neighbors] += copies[node]
        if (hubs[neighbors] != hubs[node]).any():
            hubs_to_merge = np.append(hubs[neighbors], hubs[node])
            hubs[np.isin(hubs, hubs_to_merge)] = hubs_to_merge.min()
    for member in np.flatnonzero(n_links):
        yield {
            "set_no": set_nos[member],
            "hub": hubs[member],
            "n_links": n_links[member],
        }


def _build_lane_pair_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate into one tile for every lane it must be compared with."""
    return (
        candidates.selectExpr("set_no", "copies", "text", "inline(groups)")
        .withColumn("other", expr("explode(sequence(0L, lanes - 1))"))
        .withColumns(
            {
                "tree_lane": least("lane", "other"),
                "probe_lane": greatest("lane", "other"),
            }
        )
        .drop("lanes", "other")
    )


def _build_single_lane_tiles(candidates: DataFrame) -> DataFrame:
    """Build one self-join tile per lane, replicating a sample of members across lanes to connect them."""
    return (
        candidates.selectExpr("set_no", "copies", "text", "inline(groups)")
        .withColumn(
            "other",
            expr(
                f"pmod(xxhash64(leader, set_no, lane), {_MEMBERS_PER_VISITOR} * lanes)"
            ),
        )
        .withColumn(
            "lane",
            expr(
                "explode(array_distinct(array(lane, if(other < lanes, other, lane))))"
            ),
        )
        .withColumns({"tree_lane": col("lane"), "probe_lane": col("lane")})
        .drop("lanes", "other")
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "set_no")


@dataclass(frozen=True)
class TileJoin:
    """Similarity join within each group, with at most about ``lane_sets`` sets and ``lane_shingles`` shingles per lane.

    *Members* have one row per set and group: ``leader``, ``set_no``, ``size``, and ``entries``, the prefix
    shingles that assign the set to the group. *Candidates* have one row per set: ``set_no``, ``size``, its
    number of ``copies``, its ``text``, which takes half the bytes of the set, and its ``groups`` from `place`.
    """

    order: Broadcast
    width: int
    percent: int
    lane_sets: int
    lane_shingles: int

    def place(
        self, members: DataFrame, is_connected: Column | bool = False
    ) -> DataFrame:
        """Return each set's ``groups``, with its assigned lane in each and the number of lanes to compare it with.

        Members of a group marked by ``is_connected`` need not be compared with each other. Their lanes come last
        and are joined only with the lanes of unmarked members. Groups with no unmarked members are dropped.
        """

        def count_lanes(condition: Column) -> Column:
            n_shingles = F.sum(when(condition, least("size", lit(self.lane_shingles))))
            return ceil(
                greatest(
                    count_if(condition) / self.lane_sets,
                    n_shingles / self.lane_shingles,
                )
            )

        flagged_members = members.withColumn("settled", lit(is_connected))
        settled = col("settled")
        lane_counts = flagged_members.groupBy("leader").agg(
            count_lanes(~settled).alias("open"), count_lanes(settled).alias("closed")
        )
        lane = expr(
            "if(settled, open, 0) + pmod(xxhash64(leader, set_no), if(settled, closed, open)) AS lane"
        )
        n_lanes = expr("open + if(settled, 0, closed) AS lanes")
        return (
            join_aggregate(flagged_members, lane_counts.where("open > 0"), ["leader"])
            .groupBy("set_no")
            .agg(
                collect_list(struct("leader", lane, n_lanes, "entries")).alias("groups")
            )
        )

    def _links(self, tiles: DataFrame, once: bool) -> DataFrame:
        """Join every tile. If ``once`` is set, count each link only in the group of its first common shingle."""
        order = self.order
        width = self.width
        threshold_percent = self.percent

        def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            members = _iter_tile_members(batches, order.value, width)
            links = (
                link
                for (_, *lanes), rows in groupby(members, itemgetter(0))
                for link in _join_tile(
                    [member for _, member in rows], *lanes, threshold_percent, once
                )
            )
            while chunk := list(islice(links, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk, _LINKS_SCHEMA)

        sorted_tiles = tiles.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
            *_TILE_KEY_COLUMNS
        )
        return materialize(
            sorted_tiles.mapInArrow(join_tiles, "set_no long, hub long, n_links long")
        )

    def count_links(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``component`` and ``n_links`` of the linked sets, joining every pair of lanes in each group."""
        links = self._links(_build_lane_pair_tiles(candidates), once=True)
        counts = links.groupBy("set_no").agg(F.sum("n_links").alias("n_links"))
        return _find_components(links.select("set_no", "hub")), counts

    def connect(self, candidates: DataFrame) -> DataFrame:
        """Return the same components as `count_links`, skipping comparisons of sets already known to be connected.

        Each lane is first self-joined, which completes single-lane groups and connects a cluster of
        near-duplicates in linear time. The members of a group's largest component are then marked as connected,
        and every other member is joined with the whole group.
        """
        materialized_candidates = materialize(candidates)
        initial_components = _find_components(
            self._links(
                _build_single_lane_tiles(materialized_candidates), once=False
            ).select("set_no", "hub")
        )
        multi_lane_members = (
            materialized_candidates.selectExpr("set_no", "size", "inline(groups)")
            .where("lanes > 1")
            .drop("lane", "lanes")
        )
        labelled_members = materialize(
            multi_lane_members.join(initial_components, "set_no", "left").withColumn(
                "component", coalesce("component", "set_no")
            )
        )
        component_sizes = labelled_members.groupBy("leader", "component").count()
        largest_components = component_sizes.groupBy("leader").agg(
            expr("max_by(component, struct(count, component)) AS largest")
        )
        pending_sets = materialize(
            self.place(
                join_aggregate(labelled_members, largest_components, ["leader"]),
                expr("component = largest"),
            )
        )
        if pending_sets.isEmpty():
            return initial_components
        links = self._links(
            _build_lane_pair_tiles(
                materialized_candidates.drop("groups").join(pending_sets, "set_no")
            ),
            once=False,
        )
        return _find_components(initial_components.union(links.select("set_no", "hub")))
