"""An exact similarity join of rare products to common ones within edit distance 2, without comparing all pairs.

Two edits leave one of a string's three segments intact (Li et al., "Pass-Join", 2011), so products are
compared only if they share a segment. A segment such as 'mg tablets' can be shared by much of the catalogue.
Products with such a *hot* segment are joined on their deletion variants instead: strings within two edits
share a variant, while strings that merely share a suffix do not. Either way, the cost per product depends
on its length and its near neighbours, not on the size of the catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, levenshtein, when

from billwright.operators.grouping import first_per_key
from billwright.sources.storage import materialize

_MAX_EDITS = 2
_PRODUCTS_PER_TASK = 10_000


def _segment_signatures(products: DataFrame, edits: int) -> DataFrame:
    """Return a ``signature`` per substring of ``product`` that could be an intact segment of a string within ``edits``.

    It is enough to check alignments where each side of the segment has at most as many edits as it has segments.
    """
    alignments = ", ".join(
        f"({length_diff}, {segment}, {shift})"
        for length_diff in range(-edits, edits + 1)
        for segment in range(3)
        for shift in range(-edits, edits + 1)
        if abs(shift) <= segment and abs(length_diff - shift) <= 2 - segment
    )
    segment_sql = "substr(product, 1 + third * size DIV 3 + shift, (third + 1) * size DIV 3 - third * size DIV 3)"
    return (
        products.selectExpr(
            "*", f"inline(array({alignments})) AS (growth, third, shift)"
        )
        .selectExpr("*", "length(product) - growth AS size")
        .selectExpr(
            "product",
            "line_count",
            f"xxhash64(size, third, {segment_sql}) AS signature",
        )
    )


def _deletion_signatures(products: DataFrame) -> DataFrame:
    """Return a ``signature`` for each variant of ``product`` with up to two characters deleted.

    Deleting just past the end is a no-op, which covers the variants with fewer deletions.
    """
    return (
        products.selectExpr(
            "*", "explode(sequence(1, length(product) + 1)) AS first_cut"
        )
        .selectExpr("*", "overlay(product, '', first_cut, 1) AS rest")
        .selectExpr("*", "explode(sequence(first_cut, length(rest) + 1)) AS second_cut")
        .selectExpr(
            "product",
            "line_count",
            "xxhash64(overlay(rest, '', second_cut, 1)) AS signature",
        )
    )


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, min_ratio: int
) -> DataFrame:
    """Join on ``signature`` and keep the pairs that meet the line count ratio and edit ``distance`` thresholds."""
    targets = index.withColumnsRenamed(
        {"product": "matched_product", "line_count": "matched_count"}
    )
    pairs = probes.join(targets, "signature").drop("signature")
    meets_ratio = col("matched_count") >= col("line_count") * min_ratio
    distance = when(meets_ratio, levenshtein("product", "matched_product", _MAX_EDITS))
    return pairs.withColumn("distance", distance).where("distance > 0")


def find_spelling_matches(typed_lines: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Match each product to the nearest one within two edits that has at least ``min_ratio`` times its line count.

    Ties are broken by higher line count, then lexicographically. Matches are not applied transitively.
    """
    counts = materialize(
        typed_lines.where("product IS NOT NULL")
        .groupBy("product")
        .agg(count("*").alias("line_count"))
    )
    num_partitions = max(
        counts.count() // _PRODUCTS_PER_TASK,
        typed_lines.sparkSession.sparkContext.defaultParallelism,
    )
    probes = _segment_signatures(
        counts.repartition(num_partitions, "product"), _MAX_EDITS
    )
    index = _segment_signatures(counts.where(col("line_count") >= min_ratio), edits=0)
    # A segment is a hot key when the products sharing it outnumber the deletion variants of any one of them.
    max_length = F.max(length("product")).cast("bigint")
    is_hot = count("*") > (max_length + 1) * (max_length + 2) / 2
    hot_keys = materialize(
        index.groupBy("signature").agg(is_hot.alias("crowded")).where("crowded")
    )
    candidates = _find_candidate_pairs(
        probes, index.join(hot_keys, "signature", "left_anti"), min_ratio
    )

    def expand_hot_products(segments: DataFrame) -> DataFrame:
        hot_products = segments.join(hot_keys, "signature", "left_semi").drop(
            "signature"
        )
        # The planner underestimates the row count after explode; the merge hint prevents a broadcast join.
        return _deletion_signatures(
            hot_products.repartition(num_partitions, "product").distinct()
        ).hint("merge")

    if not hot_keys.isEmpty():
        candidates = candidates.union(
            _find_candidate_pairs(
                expand_hot_products(probes), expand_hot_products(index), min_ratio
            )
        )
    return first_per_key(
        candidates, ["product"], ["distance", desc("matched_count"), "matched_product"]
    )
