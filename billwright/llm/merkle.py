"""Merkle manifests for tables: a root hash that commits to every row, and an inclusion proof for each row.

Each group's rows form the leaves of a tree, and the group subroots form the leaves of a top-level tree. Trees are
built level by level. Each level is self-joined on computed sibling indices to attach every node's siblings, and
the first child then emits the parent. Each join key matches at most one node, so a group that holds most of the
rows causes no skew, and only digests are shuffled.

A parent digest is the SHA-256 of its children's concatenated lowercase hex digests. The last parent in a level may
have fewer children than the arity, even just one. A level with a single node is the root of its tree.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from billwright.errors import InputError
from billwright.functions.columns import ColumnOrName, as_column
from billwright.operators.grouping import (
    first_per_key,
    join_aggregate,
    number_rows,
    union_all,
)
from billwright.sources.storage import Location, materialize

_MANIFEST_FILE = "manifest.json"
_ROWS, _GROUPS = "rows", "groups"
# Nodes are keyed by `tree` and `index`. `step` holds the digests of the node's left and right siblings.
_NODE_SCHEMA = "tree struct<name string>, index long, digest binary, step struct<before binary, after binary>"
# The upper levels are small, and would otherwise be written as one tiny file per shuffle partition.
_NODES_PER_TASK = 8192
_IS_ROOT = "index = 0 AND length(step.after) = 0"


@dataclass(frozen=True)
class ManifestLayout:
    """Tree layout: each leaf hashes the ``fields`` columns in order, and each ``group`` is sorted by ``key``."""

    fields: Sequence[str] = ("doc_id", "source", "text")
    key: str = "doc_id"
    group: str = "source"
    arity: int = 2

    def __post_init__(self):
        if self.arity < 2:
            raise ValueError("A node must have room for at least two children.")


def _to_hex(digests: ColumnOrName) -> Column:
    return lower(F.hex(digests))


def _cast_to_string(name: str) -> Column:
    return col(f"`{name}`").cast("string")


def _null_safe_key(name: Column) -> Column:
    """Wrap the value in a struct so that null join keys match each other."""
    return struct(name.cast("string").alias("name"))


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as '<UTF-8 byte length>:<text>', or '-' if null."""
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in map(_cast_to_string, fields)
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root hash from a leaf and its proof, without reading any other row."""
    return aggregate(
        proof,
        as_column(leaf),
        lambda acc, step: sha2(concat(step.before, acc, step.after), 256),
    )


def sibling_index(index: Column, offset: int, arity: int) -> Column:
    """Return the index of the sibling ``offset`` positions ahead, wrapping around within the same parent."""
    if arity == 2:
        return index.bitwiseXOR(1)
    return index - index % arity + pmod(index + offset, lit(arity))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the ``step`` column of sibling digests, using one self-join per sibling offset."""
    joined, offsets = nodes, range(1, arity)
    for offset in offsets:
        shifted_index = sibling_index(col("index"), -offset, arity).alias("index")
        siblings = nodes.select(
            "tree", shifted_index, col("digest").alias(f"sibling_{offset}")
        )
        joined = joined.join(siblings, ["tree", "index"], "left")

    def concat_siblings(wraps_around: bool) -> Column:
        def get_sibling_digest(offset: int) -> Column:
            is_on_side = (col("index") % arity + offset >= arity) == wraps_around
            return coalesce(when(is_on_side, col(f"sibling_{offset}")), lit(b""))

        return concat(*map(get_sibling_digest, offsets))

    return joined.select(
        *nodes.columns,
        struct(
            concat_siblings(True).alias("before"), concat_siblings(False).alias("after")
        ).alias("step"),
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    digest = unhex(sha2(_to_hex(concat("digest", "step.after")), 256))
    first_children = level.where(f"index % {arity} = 0 AND NOT ({_IS_ROOT})")
    return first_children.select(
        "tree", expr(f"index DIV {arity} AS index"), digest.alias("digest")
    )


def _write_levels(leaves: DataFrame, arity: int, folder: Location) -> list[DataFrame]:
    """Write each level to Parquet, starting with the indexed leaves, and read it back to build the next level."""
    nodes, levels = materialize(leaves), []
    n_nodes, n_trees, max_index = nodes.agg(
        count("*"), count_if(col("index") == 0), F.max("index")
    ).first()
    while True:
        level_dir = folder / f"level-{len(levels)}"
        level = _with_siblings(nodes, arity)
        level.coalesce(n_nodes // _NODES_PER_TASK + 1).write.parquet(level_dir.path)
        levels.append(level_dir.read_parquet(level.schema))
        if not max_index:
            return levels
        nodes = _build_parent_level(levels[-1], arity)
        n_nodes = n_nodes // arity + n_trees
        max_index = max_index // arity


def _get_roots(levels: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        *(level.where(_IS_ROOT).select("tree", "digest") for level in levels)
    )


def _with_paths(
    nodes: DataFrame, upper_levels: Sequence[DataFrame], arity: int
) -> DataFrame:
    """Add the ``path`` column: the proof steps from each node through ``upper_levels`` to the root of its tree.

    Paths are propagated top-down, so a long path is shuffled once per parent rather than once per leaf.
    """
    node_step = when(expr(_IS_ROOT), array()).otherwise(array("step"))
    if not upper_levels:
        return nodes.withColumn("path", node_step)
    parents = _with_paths(upper_levels[0], upper_levels[1:], arity).selectExpr(
        "tree", "index AS parent", "path"
    )
    joined = nodes.withColumn("parent", expr(f"index DIV {arity}")).join(
        parents, ["tree", "parent"], "left"
    )
    return joined.withColumn("path", concat(node_step, coalesce("path", array()))).drop(
        "parent"
    )


class Manifest:
    """A manifest loaded from a folder written by `write_manifest`. ``root`` is None if the manifest is empty."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest_dir = Location(spark, folder)
        if not (manifest_dir / _MANIFEST_FILE).exists():
            raise InputError(f"There is no complete manifest at {folder}.")
        metadata = json.loads((manifest_dir / _MANIFEST_FILE).read_text())
        self.layout = ManifestLayout(**metadata["layout"])
        self.root = metadata["root"]
        self._rows, self._groups = (
            [
                (manifest_dir / subdir / f"level-{level_index}").read_parquet(
                    f"{_NODE_SCHEMA}, label struct<name string>"
                )
                for level_index in range(metadata["levels"][subdir])
            ]
            for subdir in (_ROWS, _GROUPS)
        )

    def subroots(self) -> DataFrame:
        """Return each group's ``subroot``, for quickly finding the groups that differ between two manifests."""
        return self._groups[0].select(
            col("label.name").alias(self.layout.group),
            _to_hex("digest").alias("subroot"),
        )

    def _proven(self, leaves: DataFrame) -> DataFrame:
        """Add the ``leaf``, ``subroot``, ``root`` and ``proof`` columns to leaf nodes."""
        groups = _with_paths(self._groups[0], self._groups[1:], self.layout.arity)
        group_paths = materialize(
            groups.select(
                col("label").alias("tree"), _to_hex("digest").alias("subroot"), "path"
            )
        )
        row_paths = _with_paths(leaves, self._rows[1:], self.layout.arity)

        def hex_encode_step(step: Column) -> Column:
            return struct(
                _to_hex(step.before).alias("before"), _to_hex(step.after).alias("after")
            )

        return row_paths.join(
            group_paths.withColumnRenamed("path", "group_path"), "tree", "left"
        ).withColumns(
            {
                "leaf": _to_hex("digest"),
                "root": lit(self.root).cast("string"),
                "proof": transform(concat("path", "group_path"), hex_encode_step),
            }
        )

    def proofs(self) -> DataFrame:
        """Return each entry's key and group as strings, with its ``leaf``, ``subroot``, ``root`` and ``proof``.

        Each proof step holds one level's siblings ``before`` and ``after`` the node; see `compute_root_from_proof`.
        """
        id_columns = col("label.name").alias(self.layout.key), col("tree.name").alias(
            self.layout.group
        )
        return self._proven(self._rows[0]).select(
            *id_columns, "leaf", "subroot", "root", "proof"
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each input row, returning its key, its `proofs` columns, ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the row's current values and the stored proof; ``verified`` is true if
        it equals the manifest root. If several entries share the key (null included), the first exact match is
        used, falling back to the first entry. A row whose key is not in the manifest has no proof and fails.
        """
        key = col(f"`{self.layout.key}`")
        leaves = self._rows[0]
        actual_digest = unhex(leaf_digest(self.layout.fields))
        hashed = df.select(
            key.alias("key"),
            _null_safe_key(key).alias("label"),
            actual_digest.alias("found"),
        )
        entries = leaves.select(
            "label",
            col("digest").alias("found"),
            struct("tree", "index", "digest", "step"),
        )
        exact_lookup = first_per_key(
            entries.toDF("label", "found", "equal"), ["label", "found"], ["equal"]
        )
        fallback_lookup = first_per_key(
            entries.drop("found").toDF("label", "first"), ["label"], ["first"]
        )
        matched = join_aggregate(
            join_aggregate(hashed, exact_lookup, ["label", "found"], "left"),
            fallback_lookup,
            ["label"],
            "left",
        )
        nodes = matched.select("key", "found", coalesce("equal", "first").alias("node"))
        recomputed = self._proven(nodes.select("key", "found", "node.*")).select(
            col("key").alias(self.layout.key),
            "leaf",
            "subroot",
            "root",
            "proof",
            compute_root_from_proof(_to_hex("found"), "proof").alias("folded_root"),
        )
        return recomputed.withColumn("verified", expr("(folded_root = root) IS TRUE"))

    def discrepancies(self, df: DataFrame) -> DataFrame:
        """Return the keys, as strings, whose input rows differ from the manifest.

        Unlike `verify`, this detects missing and duplicated rows. ``n_missing`` counts entries absent from the
        input, and ``n_unlisted`` counts input rows absent from the manifest; a modified row adds to both.
        Duplicates are counted individually, and null is a valid key. The result is empty if and only if the
        input has the same root hash. For an empty input, it contains every key in the manifest.
        """
        label = _null_safe_key(_cast_to_string(self.layout.key))
        digest = unhex(leaf_digest(self.layout.fields))
        combined = (
            self._rows[0]
            .selectExpr("label", "digest", "1 AS missing")
            .union(df.select(label, digest, lit(-1)))
        )
        unmatched = (
            combined.groupBy("label", "digest")
            .agg(F.sum("missing").alias("missing"))
            .where("missing != 0")
        )
        return unmatched.groupBy(col("label.name").alias(self.layout.key)).agg(
            expr("sum(greatest(missing, 0)) AS n_missing"),
            expr("sum(greatest(-missing, 0)) AS n_unlisted"),
        )

    def amend(
        self, folder: str, added: DataFrame, removed: DataFrame | None = None
    ) -> "Manifest":
        """Apply deletes and inserts, write the updated manifest to a new folder, and return it.

        Entries whose key is in ``removed`` (null included) are deleted before ``added`` is inserted, so a key in
        both is replaced. The result equals `write_manifest` on the updated table, but unchanged rows reuse their
        stored digests instead of being reread. The key must be an integer or a string, and its type comes from
        ``added``, which may be empty. Unknown keys in ``removed`` and any extra columns are ignored.
        """
        added_hashes = _hash_rows(added, self.layout)
        retained_leaves = self._rows[0]
        key_type = added_hashes.schema["key"].dataType
        if not isinstance(key_type, IntegralType | StringType):
            raise InputError(
                f"A manifest whose key is a {key_type.simpleString()} can only be written anew."
            )
        if removed is not None:
            removed_keys = removed.select(
                _null_safe_key(_cast_to_string(self.layout.key)).alias("label")
            ).distinct()
            retained_leaves = join_aggregate(
                retained_leaves, removed_keys, ["label"], "left_anti"
            )
        retained_hashes = retained_leaves.select(
            "tree", col("label.name").cast(key_type).alias("key"), "digest"
        )
        return _write_trees(
            union_all(retained_hashes, added_hashes), folder, self.layout
        )


def _hash_rows(df: DataFrame, layout: ManifestLayout) -> DataFrame:
    tree = _null_safe_key(_cast_to_string(layout.group))
    key = col(f"`{layout.key}`")
    digest = unhex(leaf_digest(layout.fields))
    return df.select(tree.alias("tree"), key.alias("key"), digest.alias("digest"))


def write_manifest(
    df: DataFrame, folder: str, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Write a manifest for ``df`` to a new folder and return it.

    Groups are sorted by the UTF-8 bytes of their name and leaves by key, nulls first. Ties are broken by digest,
    and each duplicate row gets its own leaf, so the root depends only on the data, not on its partitioning.
    Null is distinct from the empty string, and columns outside the layout are ignored. An empty input produces
    a manifest with no root. The folder is a valid manifest only once the write has completed.
    """
    return _write_trees(_hash_rows(df, layout), folder, layout)


def _write_trees(hashed: DataFrame, folder: str, layout: ManifestLayout) -> Manifest:
    manifest_dir = Location(hashed.sparkSession, folder)
    # `serial` exists only so that duplicates of a row can be spread across tasks.
    hashed = materialize(hashed.withColumn("serial", monotonically_increasing_id()))
    numbered = number_rows(hashed, ["tree"], ["key", "digest", "serial"], "index")
    leaves = numbered.select(
        "tree", "index", "digest", _null_safe_key(col("key")).alias("label")
    )
    row_levels = _write_levels(leaves, layout.arity, manifest_dir / _ROWS)

    subroots = _get_roots(row_levels).select(
        _null_safe_key(lit(None)).alias("tree"), col("tree").alias("label"), "digest"
    )
    group_levels = _write_levels(
        number_rows(subroots, ["tree"], ["label"], "index"),
        layout.arity,
        manifest_dir / _GROUPS,
    )
    root_row = _get_roots(group_levels[-1:]).select(_to_hex("digest")).first()
    level_counts = {_ROWS: len(row_levels), _GROUPS: len(group_levels)}
    (manifest_dir / _MANIFEST_FILE).write_text(
        json.dumps(
            {
                "layout": asdict(layout),
                "root": root_row and root_row[0],
                "levels": level_counts,
            }
        )
    )
    return Manifest(manifest_dir.spark, folder)
