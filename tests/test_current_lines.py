"""Tests for the correctness and shuffle cost of selecting current lines. All data is synthetic."""

from collections import Counter
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import spark_partition_id

from billwright.operators import archive
from billwright.plans.archive import clean_extracted_lines
from tests.test_scale import LARGE_SCALE_CONF, configured, get_physical_plan

LINES_SCHEMA = "doc_id long, run_no int, line_no int, price string"


def test_colocates_short_documents_and_splits_long_ones_across_partitions(spark):
    short_docs_df = spark.range(0, 1000, 1, 4).selectExpr(
        "id % 50 AS doc_id", "1 AS run_no", "int(id DIV 50) AS line_no"
    )
    long_doc_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "-1L AS doc_id", "1 AS run_no", "int(id) AS line_no"
    )
    with configured(spark, LARGE_SCALE_CONF):
        doc_partition_counts = Counter(
            archive.current_lines(short_docs_df.union(long_doc_df))
            .select("doc_id", spark_partition_id())
            .collect()
        )
    assert [
        line_count
        for (doc_id, _), line_count in doc_partition_counts.items()
        if doc_id >= 0
    ] == [20] * 50
    assert (
        doc_partition_counts.total() == 31_000
        and max(doc_partition_counts.values()) < 30_000 / 8
    )


def test_deduplicates_by_key_and_never_supersedes_null_keys(spark):
    keys = list(product([None, -5, 2**40], [None, 1, 3], [None, -256, -1, 0, 255, 256]))
    rows = [(*key, price) for key in keys for price in ("1", "1", "2", None)]
    current_df = archive.current_lines(spark.createDataFrame(rows, LINES_SCHEMA))
    assert current_df.columns == ["doc_id", "run_no", "line_no", "price"]
    assert Counter(line[:3] for line in current_df.collect()) == Counter(
        key for key in keys if None in key or key[1] == 3
    )
    assert archive.current_lines(spark.createDataFrame([], LINES_SCHEMA)).isEmpty()


def test_skewed_key_is_partially_deduplicated_before_shuffle(spark):
    lines_df = spark.range(0, 63_000, 1, 4).selectExpr(
        "if(id % 21 = 0, id, 1) AS doc_id",
        "int(id % 2) AS run_no",
        "7 AS line_no",
        "'1' AS price",
    )
    current_df = archive.current_lines(lines_df)
    assert "row_number(), 1, Partial" in get_physical_plan(current_df)
    assert sorted(current_df.collect()) == sorted(
        [(1, 1, 7, "1"), *((n, n % 2, 7, "1") for n in range(0, 63_000, 21))]
    )


def test_lines_are_cleaned_once_before_shuffle(spark, made):
    with configured(spark, LARGE_SCALE_CONF):
        post_shuffle, _, pre_shuffle = get_physical_plan(
            clean_extracted_lines(spark, made.folder).select("price")
        ).partition("Exchange")
    assert (pre_shuffle.count("(nan,None)"), post_shuffle.count("(nan,None)")) == (1, 0)


def test_type_conversion_runs_before_shuffle(spark):
    typed_df = archive.typed_lines(
        spark.createDataFrame([(1, 1, 1, "€2.50")], LINES_SCHEMA), "price"
    )
    with configured(spark, LARGE_SCALE_CONF):
        post_shuffle, _, pre_shuffle = get_physical_plan(
            typed_df.where("price > 0")
        ).partition("Exchange")
    assert (pre_shuffle.count("translate("), post_shuffle.count("translate(")) == (1, 0)


def test_type_conversion_keeps_malformed_lines_without_falling_back_to_older_run(spark):
    rows = [
        (1, 1, 1, "5"),
        (1, 1, 2, "9" * 40),
        (1, 2, 1, "n/a"),
        (2, 1, 1, "(1,000.5)"),
        (2, 1, 1, "(1,000.5)"),
    ]
    rows += [(None, 1, 1, "3"), (3, None, 1, None), (4, 1, None, "")]
    typed_df = archive.typed_lines(spark.createDataFrame(rows, LINES_SCHEMA), "price")
    expected = [
        (1, 1, None),
        (2, 1, Decimal("-1000.5")),
        (None, 1, 3),
        (3, 1, None),
        (4, None, None),
    ]
    assert typed_df.columns == ["doc_id", "line_no", "price"]
    assert Counter(typed_df.collect()) == Counter(expected)
    assert archive.typed_lines(
        spark.createDataFrame([], LINES_SCHEMA), "price"
    ).isEmpty()
