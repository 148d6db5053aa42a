"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are shuffled with a fixed seed, repeated as needed to reach its target, and split
into blocks by word offset; the target determines the source's block quota. A binary tree over the
output shards splits these quotas: at each node, a multivariate hypergeometric draw decides how many
blocks of each source go to the left child. Every shard therefore gets the same number of blocks, distributed
as in a uniform shuffle, and the totals stay exact. Each shard takes its own range of each source's permuted
blocks and shuffles their documents locally. Documents are never split.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from billwright.errors import InputError
from billwright.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_row_key,
    row_key,
    broadcast_model,
    text_or_empty,
)
from billwright.operators.grouping import first_per_key, running_total
from billwright.sources.storage import materialize

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population smaller than 10^9.
MAX_BLOCKS = 10**9 - 1


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix. Sizes are measured in words, delimited by ASCII whitespace.

    ``weights`` is either a mapping from source to weight, where omitted sources get zero, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total target is ``volume`` times
    the corpus size, with each source capped at ``max_epochs`` epochs.

    Each shard holds about ``shard_words`` words, or fewer if needed to reach ``min_shards``. A mix of more than
    `MAX_BLOCKS` blocks raises an error that reports the required ``block_words``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    block_words: int = 4096
    shard_words: int = 2**20
    min_shards: int = 8


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(total)
    remaining_weight = sum(exact_weights)
    active_sources = [source for source, weight in enumerate(exact_weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / exact_weights[source]
    ):
        targets[source] = min(
            remaining_words * exact_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


class SplittingTree:
    """Assigns ``quotas[source]`` blocks to shards. Any task can compute a shard independently from the seed."""

    def __init__(self, quotas: Sequence[int], n_shards: int, seed: int):
        self.quotas = np.array(quotas, np.int64)
        self.n_shards = n_shards
        self.seed = seed
        # Affine permutation: a source's nth draw maps to block (n * stride + shift) % quota.
        moduli = np.maximum(self.quotas, 1)
        rng = np.random.default_rng(seed)
        self.strides = rng.integers(moduli)
        self.shifts = rng.integers(moduli)
        while (not_coprime := np.gcd(self.strides, moduli) != 1).any():
            self.strides += not_coprime

    def blocks(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source indices and block indices assigned to a shard."""
        low = 0
        high = self.n_shards
        total = int(self.quotas.sum())
        counts = self.quotas
        offsets = np.zeros_like(self.quotas)
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = (
                total * middle // self.n_shards - total * low // self.n_shards
            )
            left_counts = np.random.default_rng(
                [self.seed, low, high]
            ).multivariate_hypergeometric(counts, left_capacity)
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                counts = counts - left_counts
                offsets = offsets + left_counts
        sources = np.repeat(np.arange(len(counts)), counts)
        draw_indices = (
            np.arange(len(sources)) + (offsets + counts - np.cumsum(counts))[sources]
        )
        return (
            sources,
            (draw_indices * self.strides[sources] + self.shifts[sources])
            % self.quotas[sources],
        )


def _select_gap_fillers(candidates: DataFrame) -> DataFrame:
    """Select extra documents (``closers``) to fill each source's quota gap, with their word offsets (``filled``).

    Picks the document closest in size to the gap or, if more accurate, the two largest that fit and then the closest.
    """
    keys = ["source_no", "rest"]
    sort_key = expr("struct(abs(rest - filled - size), start, row_no, size)")
    fits_gap = "size <= rest - filled"
    reduces_gap = "size < 2 * (rest - filled)"

    def add_filler(gaps: DataFrame, condition: str) -> DataFrame:
        best = F.min(
            when(
                expr(f"{condition} AND NOT array_contains(closers.row_no, row_no)"),
                sort_key,
            )
        )
        return (
            candidates.join(broadcast(gaps), keys)
            .groupBy(gaps.columns)
            .agg(best.alias("best"))
            .selectExpr(
                *keys,
                "filled + coalesce(best.size, 0) AS filled",
                "if(best IS NULL, closers, array_append(closers, struct(best.row_no, filled))) AS closers",
            )
        )

    empty_fillers = expr(
        "CAST(array() AS array<struct<row_no long, filled long>>) AS closers"
    )
    gaps = candidates.groupBy(keys).agg(F.min("start").alias("filled"), empty_fillers)
    solutions = add_filler(gaps, reduces_gap).union(
        add_filler(add_filler(add_filler(gaps, fits_gap), fits_gap), reduces_gap)
    )
    order_by = [expr("abs(rest - filled)"), size("closers"), "closers"]
    return first_per_key(solutions, ["source_no"], order_by).select(
        "source_no", "closers"
    )


class Mix:
    """A sampling plan for ``docs``, which must have ``doc_id``, ``text`` and ``source`` columns.

    Supports up to `MAX_SOURCES` sources, including null. Duplicate rows are counted individually, but rows
    that match on these three columns are interchangeable. Documents with no words are never sampled.
    The plan depends only on the data and the config, not on partitioning. An empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self.docs, self.recipe = docs, config
        doc_sizes = materialize(
            docs.select(
                monotonically_increasing_id().alias("row_no"),
                row_key("source").alias("row_key"),
                col("doc_id").cast("long"),
                col("source").cast("string"),
                regexp_count(text_or_empty(), lit(WORD_PATTERN))
                .cast("long")
                .alias("size"),
            )
        )
        self.sources = self._weigh(doc_sizes)
        source_lookup = broadcast(docs.sparkSession.createDataFrame(self.sources))
        shuffled = doc_sizes.join(
            source_lookup, col("source").eqNullSafe(col("name"))
        ).drop("name")
        shuffled = shuffled.withColumn("lot", xxhash64("row_key", lit(config.seed)))
        order_by = ["lot", "row_key", "row_no"]
        self._rows = materialize(
            running_total(shuffled, ["source_no"], order_by, {"start": "size"})
        )

    def _weigh(self, doc_sizes: DataFrame) -> pa.Table:
        """Return one row per source with its fractional ``target`` and its ``quota``, rounded to whole words."""
        size_by_source = dict(
            doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1)
        )
        if len(size_by_source) > MAX_SOURCES:
            raise InputError(f"A mix may have at most {MAX_SOURCES} sources.")
        names = sorted(size_by_source, key=lambda name: (name is None, name))
        config_weights = self.recipe.weights
        weight_by_source = (
            config_weights
            if isinstance(config_weights, Mapping)
            else dict(zip(names, cycle(config_weights)))
        )
        if any(weight < 0 for weight in weight_by_source.values()):
            raise InputError("The weight of a source cannot be negative.")
        sizes = [size_by_source[name] for name in names]
        weights = [weight_by_source.get(name, 0) for name in names]
        targets = compute_source_targets(
            sizes, weights, self.recipe.volume * sum(sizes), self.recipe.max_epochs
        )
        return pa.table(
            {
                "name": pa.array(names, pa.string()),
                "source_no": np.arange(len(names)),
                "source_size": np.array(sizes, np.int64),
                "target": np.array(targets, np.float64),
                "quota": np.array([round(target) for target in targets], np.int64),
            }
        )

    def _copies(self) -> DataFrame:
        """Return one row per sampled document copy, with its word offset (``position``) in its source's sample.

        The final partial epoch takes documents in order while they fit, then up to three more that
        reduce the gap to the target.
        """
        df = self._rows.where("size > 0").selectExpr(
            "*",
            "quota DIV source_size AS epochs",
            "quota % source_size AS rest",
            "start + size <= rest AS fits",
        )
        filler_offset = (
            "get(filter(closers, closer -> closer.row_no = row_no), 0).filled"
        )
        return (
            df.join(
                broadcast(_select_gap_fillers(df.where("NOT fits"))),
                "source_no",
                "left",
            )
            .selectExpr("*", "explode(sequence(0L, epochs)) AS epoch")
            .withColumn(
                "position",
                expr(
                    f"epoch * source_size + if(epoch < epochs OR fits, start, {filler_offset})"
                ),
            )
            .where("position IS NOT NULL")
        )

    def _draws(self) -> DataFrame:
        """Assign each sampled copy a ``shard`` and a zero-based position (``place``) within it."""
        spark = self.docs.sparkSession
        config = self.recipe
        quotas = self.sources["quota"].to_pylist()
        block_quotas = [-(-quota // config.block_words) for quota in quotas]
        if sum(block_quotas) > MAX_BLOCKS:
            min_block_words = math.ceil(sum(quotas) / (MAX_BLOCKS - len(quotas)))
            raise InputError(
                f"A mix may have at most {MAX_BLOCKS} blocks; set block_words to {min_block_words} or more."
            )
        n_shards = max(math.ceil(sum(quotas) / config.shard_words), config.min_shards)
        tree = broadcast_model(
            spark, SplittingTree(block_quotas, n_shards, config.seed)
        )
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64("source_no", "position", lit(config.seed)), "source_no", "position"
        )

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                sources, blocks = tree.value.blocks(shard)
                yield pa.record_batch(
                    {
                        "source_no": sources,
                        "block": blocks,
                        "shard": np.full(len(blocks), shard),
                    }
                )

        blocks = spark.range(n_shards).mapInArrow(
            assign_blocks, "source_no long, block long, shard long"
        )
        # Force a sort-merge join: the planner estimates one row per shard and would broadcast `blocks` at any size.
        return (
            self._copies()
            .withColumn("block", expr(f"position DIV {config.block_words}"))
            .join(blocks.hint("merge"), ["source_no", "block"])
            .withColumn("place", row_number().over(shard_window) - 1)
            .select("row_no", "row_key", "shard", "place")
        )

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and its sampled word count (``taken``).

        ``shards`` and ``places`` hold the shard and position of each sampled copy.
        """
        copies = sort_array(collect_list(struct("shard", "place"))).alias("copies")
        shards, positions = (
            coalesce(f"copies.{name}", array()) for name in ("shard", "place")
        )
        return self._rows.join(
            self._draws().groupBy("row_no").agg(copies), "row_no", "left"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
            positions.alias("places"),
        )

    def documents(self, placed: bool = False) -> DataFrame:
        """Return one row per sampled copy with all input columns. Each shard is in one partition, in shuffled order.

        If ``placed`` is true, add or overwrite the ``shard`` and ``place`` columns so that readers can restore
        that order.
        """
        sampled = (
            deduplicate_by_row_key(self.docs, "source")
            .join(self._draws(), "row_key")
            .select("shard", "place", "row")
        )
        row_with_position = (
            col("row").withField("shard", col("shard")).withField("place", col("place"))
        )
        shuffled = sampled.repartition("shard").sortWithinPartitions("shard", "place")
        return (
            shuffled.withColumn("row", row_with_position) if placed else shuffled
        ).select("row.*")
