"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

The search follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). If the bits are
permuted and split into ``radius + k`` blocks, two fingerprints within the radius match on at least ``k``
blocks, so they collide in the hash table keyed by those blocks.
"""

import random
import string
from collections.abc import Callable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from billwright.functions.columns import ColumnOrName, as_column, typed_literal
from billwright.llm.batches import (
    MEBIBYTE,
    byte_lengths,
    iter_slice_bounds,
    split_words,
)
from billwright.operators.grouping import join_aggregate
from billwright.sources.storage import materialize

FINGERPRINT_BITS = 64
# Largest Hamming distance observed between texts that share 80% of their five-word shingles.
NEAR_DUPLICATE_RADIUS = 8
_MAX_BATCH_BYTES = 2 * MEBIBYTE
_MAX_BATCH_TILES = 512
_ENTRIES_PER_TASK = 2**20
_MAX_LENGTH_WEIGHT = 12
# Lookup table from a byte value to the signs of its eight bits: +1 if set, -1 otherwise.
_BIT_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    raw_words = split_words(texts)
    words = raw_words.respelled(
        pc.ascii_trim(pc.utf8_lower(raw_words.distinct), string.punctuation)
    )
    row_term_keys, term_counts = np.unique(
        words.rows.astype(np.int64) << 32 | words.codes, return_counts=True
    )
    row_indices = row_term_keys >> 32
    term_ids = row_term_keys & 0xFFFFFFFF
    length_weights = np.minimum(byte_lengths(words.distinct), _MAX_LENGTH_WEIGHT) ** 2
    # Integer-valued weights sum exactly, so the fingerprint does not depend on summation order.
    weights = (length_weights[term_ids] * np.frexp(term_counts)[1]).astype(float)
    hash_bytes = words.hashes().astype("<u8")[term_ids].view(np.uint8).reshape(-1, 8)
    bit_scores = [
        np.bincount(
            row_indices << 8 | hash_bytes[:, byte], weights, len(texts) << 8
        ).reshape(-1, 256)
        @ _BIT_SIGNS
        for byte in range(8)
    ]
    return np.packbits(np.hstack(bit_scores) > 0, axis=1).view("<i8").ravel()


def simhash(text: ColumnOrName) -> Column:
    """Compute the 64-bit SimHash of the full text, or 0 if it has no terms (e.g. null or empty text).

    Terms are lowercased words stripped of leading and trailing punctuation. Each term's hash contributes
    to every bit, with a weight that increases with its log frequency and its length. Length is a proxy
    for rarity, which keeps fingerprints comparable across corpora.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[start:end])
            for start, end in iter_slice_bounds(texts, _MAX_BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return fingerprint(coalesce(as_column(text).cast("string"), lit("")))


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def _plan_hash_tables(radius: int, n_buckets: float) -> list[dict]:
    """Plan the fewest hash tables whose keys are wide enough to give ``n_buckets`` buckets each.

    ``mask`` selects the bits of a table's key. Fingerprints that also match on one of its ``skipped``
    blocks have already collided in an earlier table.
    """
    n_key_blocks = next(
        k for k in count(1) if 2 ** (FINGERPRINT_BITS * k / (radius + k)) >= n_buckets
    )
    bits = random.Random(0).sample(range(FINGERPRINT_BITS), FINGERPRINT_BITS)
    n_blocks = radius + n_key_blocks
    unsigned = np.array(
        [sum(1 << bit for bit in bits[block::n_blocks]) for block in range(n_blocks)],
        np.uint64,
    )
    blocks = unsigned.view(np.int64).tolist()
    return [
        {
            "mask": sum(key),
            "skipped": [
                block for block in blocks[: blocks.index(key[-1])] if block not in key
            ],
        }
        for key in combinations(blocks, n_key_blocks)
    ]


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    grouped = df.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    return materialize(
        grouped.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )


def _build_candidate_tiles(
    distinct_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Group fingerprints into tiles, with the metadata `_find_near_pair_indices` needs to emit each pair once.

    Keys are just wide enough to bring the average bucket size down to ``bucket_limit``. No key can split a
    cluster of near-duplicates, so oversized buckets are salted into sub-buckets (``lanes``), and each pair
    of lanes is compared as one tile.
    """
    if not 0 <= radius < 16 or bucket_limit < 1:
        raise ValueError(
            "The radius must be from 0 to 15 bits, and a bucket must hold at least one fingerprint."
        )
    n_members = distinct_df.count()
    tables = _plan_hash_tables(radius, n_members / bucket_limit)
    # Repartition before exploding: one task can read millions of fingerprints, each producing an entry per table.
    n_partitions = max(
        n_members * len(tables) // _ENTRIES_PER_TASK,
        distinct_df.sparkSession.sparkContext.defaultParallelism,
    )
    members_df = distinct_df.repartition(n_partitions, "fingerprint").select(
        struct("*").alias("member")
    )
    masks = typed_literal([table["mask"] for table in tables], "array<long>")
    # Pad the lists to equal length with the all-ones mask, on which distinct fingerprints never match.
    padded_skipped = [
        table["skipped"] + [-1] * (radius - len(table["skipped"])) for table in tables
    ]
    skipped = typed_literal(padded_skipped, "array<array<long>>")[col("table_no")]

    def assign_lane(member: Column) -> Column:
        return pmod(xxhash64(member.fingerprint), col("lanes"))

    exploded_df = members_df.select(
        "member", posexplode(masks).alias("table_no", "mask")
    )
    entries_df = exploded_df.selectExpr(
        "member", "table_no", "member.fingerprint & mask AS key"
    )
    hot_keys_df = materialize(
        entries_df.groupBy("table_no", "key").count().where(col("count") > bucket_limit)
    )
    member_lane = assign_lane(col("member"))
    return (
        entries_df.join(hot_keys_df, ["table_no", "key"], "left")
        .withColumn("lanes", coalesce(ceil(col("count") / bucket_limit), lit(1)))
        .withColumn("partner", explode(sequence(lit(0), col("lanes") - 1)))
        .withColumns(
            {
                "low": least(member_lane, "partner"),
                "high": greatest(member_lane, "partner"),
            }
        )
        # Spark sorts the entries for this aggregation, which is fastest with a high-cardinality column first.
        .groupBy("key", "table_no", "lanes", "low", "high")
        .agg(collect_list("member").alias("tile"))
        .where("size(tile) > 1")
        .select(
            "tile",
            transform("tile", assign_lane).alias("own_lanes"),
            "low",
            "high",
            skipped.alias("skipped"),
        )
    )


def _find_near_pair_indices(
    tiles: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate pairs as indices into the flattened tiles, which must be sorted by descending size.

    Each iteration compares all members with those ``offset`` positions ahead, so array sizes do not grow
    with the number of pairs.
    """
    sizes = pc.list_value_length(tiles["tile"]).to_numpy()
    tile_indices = np.repeat(np.arange(len(tiles)), sizes)
    fingerprints = (
        tiles["tile"].flatten().field("fingerprint").to_numpy().astype(np.uint64)
    )
    lanes = tiles["own_lanes"].flatten().to_numpy()
    lane_sums = pc.add(tiles["low"], tiles["high"]).to_numpy()
    skipped = (
        tiles["skipped"]
        .flatten()
        .to_numpy()
        .astype(np.uint64)
        .reshape(len(tiles), radius)
    )
    for offset in range(1, sizes[0]):
        end = sizes[sizes > offset].sum()
        diff_bits = fingerprints[: end - offset] ^ fingerprints[offset:end]
        left = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        right = left + offset
        left_tiles = tile_indices[left]
        is_tile_pair = (
            (tile_indices[right] == left_tiles)
            & (lanes[left] + lanes[right] == lane_sums[left_tiles])
            & (diff_bits[left, None] & skipped[left_tiles]).all(axis=1)
        )
        if is_tile_pair.any():
            yield left[is_tile_pair], right[is_tile_pair]


def _list_pairs(tiles: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    fingerprints = tiles["tile"].flatten().field("fingerprint").to_numpy()
    for left, right in _find_near_pair_indices(tiles, radius):
        pair = fingerprints[left], fingerprints[right]
        yield pa.record_batch(
            {"fingerprint": np.minimum(*pair), "other": np.maximum(*pair)}
        )


def _count_near_duplicates(
    tiles: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    """For each member with neighbors, yield their total ``copies`` and the minimum ``first_id``, including its own."""
    fingerprints, ids, copies = tiles["tile"].flatten().flatten()
    # Ids may be null or strings, so compare their sort ranks instead. Nulls sort last.
    id_order = pc.sort_indices(ids).to_numpy()
    ranks = np.empty(len(ids), np.int64)
    ranks[id_order] = np.arange(len(ids))
    copies = copies.to_numpy()
    totals = np.zeros(len(ids), np.int64)
    min_ranks = ranks.copy()
    for pair in _find_near_pair_indices(tiles, radius):
        for members, neighbors in (pair, pair[::-1]):
            totals[members] += copies[neighbors]
            min_ranks[members] = np.minimum(min_ranks[members], ranks[neighbors])
    counts = pa.record_batch(
        {
            "fingerprint": fingerprints,
            "first_id": ids.take(id_order[min_ranks]),
            "copies": totals,
        }
    )
    yield counts.filter(totals > 0)


def _compare_tiles(
    tiles_df: DataFrame,
    radius: int,
    compare_fn: Callable[[pa.RecordBatch, int], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``compare_fn`` to each batch of tiles in bounded chunks, largest tiles first."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_order = np.argsort(-pc.list_value_length(batch["tile"]).to_numpy())
            for start in range(0, len(batch), _MAX_BATCH_TILES):
                yield from compare_fn(
                    batch.take(size_order[start : start + _MAX_BATCH_TILES]), radius
                )

    return tiles_df.mapInArrow(compare_partition, schema)


def find_near_duplicate_pairs(
    df: DataFrame, radius: int = NEAR_DUPLICATE_RADIUS, bucket_limit: int = 256
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``radius`` bits, with the larger in ``other``."""
    distinct_df = _distinct_fingerprints(df)
    schema = distinct_df.selectExpr("fingerprint", "fingerprint AS other").schema
    return _compare_tiles(
        _build_candidate_tiles(distinct_df, radius, bucket_limit),
        radius,
        _list_pairs,
        schema,
    )


def find_near_duplicates(
    df: DataFrame, radius: int = NEAR_DUPLICATE_RADIUS, bucket_limit: int = 256
) -> DataFrame:
    """Add near-duplicate statistics to a DataFrame with ``doc_id`` and ``fingerprint`` columns.

    ``n_near`` counts the other rows within ``radius`` bits, including exact matches, and ``first_near_id`` is the
    minimum id among those rows and the row itself. Existing columns with these names are replaced. Null fingerprints
    never match, and empty input gives empty output. Fingerprints are deduplicated before the search, tiles emit
    aggregates rather than pairs, and ``bucket_limit`` does not affect the result. The input is read twice, so
    materialize it first.
    """
    distinct_df = _distinct_fingerprints(df)
    counts_df = _compare_tiles(
        _build_candidate_tiles(distinct_df, radius, bucket_limit),
        radius,
        _count_near_duplicates,
        distinct_df.schema,
    )
    summary_df = (
        distinct_df.unionByName(counts_df)
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    new_columns = {
        "n_near": coalesce("n_near", lit(0)),
        "first_near_id": coalesce("first_near_id", "doc_id"),
    }
    return join_aggregate(
        df.drop(*new_columns), summary_df, ["fingerprint"], "left"
    ).withColumns(new_columns)
