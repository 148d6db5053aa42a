"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from billwright.operators.estimates import estimate_frequent_products
from billwright.plans import reports
from tests.support import Dataset, group_by_key, collect_rows


@pytest.fixture(scope="module", params=["made", "empty", "sf0.1"])
def archive(request, data_dir):
    if request.param == "sf0.1":
        dataset = Dataset(str(data_dir / request.param))
    else:
        dataset = request.getfixturevalue(request.param)
    return dataset, dataset.sql("typed_invoice_lines")


def test_distinct_counts(spark, archive):
    dataset, _ = archive
    by_supplier = group_by_key(
        dataset.extracted_lines, lambda row: row.supplier_type or "unknown"
    )
    estimates = collect_rows(reports.approx_supplier_distincts(spark, dataset.folder))
    assert {row["supplier_type"]: row["row_count"] for row in estimates} == {
        k: len(v) for k, v in by_supplier.items()
    }
    source_columns = {
        "invoice_count": "invoice_number",
        "account_count": "account_number",
        "batch_count": "batch",
    }
    for estimate in estimates:
        for metric, column in source_columns.items():
            values = {
                (getattr(row, column) or "").strip().lower()
                for row in by_supplier[estimate["supplier_type"]]
            }
            exact_count = len(values - {"", "nan", "none", "null", "n/a"})
            assert abs(estimate[metric] - exact_count) <= 0.05 * exact_count


def test_quantiles(spark, archive):
    dataset, typed_lines = archive
    by_supplier = group_by_key(
        (x for x in typed_lines if x["invoice_value"] is not None),
        lambda line: line["supplier_type"],
    )
    estimates = collect_rows(reports.approx_line_value_quantiles(spark, dataset.folder))
    assert {row["supplier_type"]: row["line_count"] for row in estimates} == {
        k: len(v) for k, v in by_supplier.items()
    }
    for estimate in estimates:
        values = sorted(
            line["invoice_value"] for line in by_supplier[estimate["supplier_type"]]
        )
        for metric, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, estimate[metric]) + 1
            max_rank = bisect_right(values, estimate[metric])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_frequent_products(spark, archive):
    dataset, typed_lines = archive
    exact_counts = Counter(
        line["product"] for line in typed_lines if line["product"] is not None
    )
    estimates = dict(reports.approx_frequent_products(spark, dataset.folder).collect())
    total = exact_counts.total()
    assert {
        product
        for product, line_count in exact_counts.items()
        if line_count >= 0.005 * total
    } <= set(estimates)
    for product, line_count in estimates.items():
        assert (
            exact_counts[product] >= 0.004 * total
            and abs(line_count - exact_counts[product]) <= 0.001 * total
        )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 200 = 0 THEN 'on the limit' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END"
    ((product, line_count),) = estimate_frequent_products(
        spark.range(0, 400_000, 1, 8).selectExpr(f"{product_expr} AS product")
    ).collect()
    assert product == "on the limit" and abs(line_count - 2000) <= 400
