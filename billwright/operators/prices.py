"""Price reports over typed invoice lines.

Lines are pre-aggregated to one row per day or per price. All window functions run on those aggregates,
so the window size per product is bounded regardless of how many lines the product has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    expr,
    floor,
    lag,
    max_by,
    struct,
    unix_date,
    when,
)

from billwright.functions.numbers import SUM_TYPE
from billwright.operators.grouping import join_aggregate, top_per_key
from billwright.schemas import UNKNOWN_SUPPLIER
from billwright.sources.storage import materialize

PURCHASE_COLUMNS = ("supplier_type", "product", "invoice_date", "qty", "price")
_PRICE_BAND_WIDTH = 100


def _filter_valid_purchases(typed_lines: DataFrame) -> DataFrame:
    """Keep lines with a date, a product, a positive quantity and price, and a known supplier."""
    return typed_lines.dropna(subset=["product", "invoice_date"]).where(
        f"qty > 0 AND price > 0 AND supplier_type != '{UNKNOWN_SUPPLIER}'"
    )


def detect_price_changes(typed_lines: DataFrame) -> DataFrame:
    """Find dates on which a supplier's last price for a product differs from that of the previous invoice date."""
    daily_prices = (
        _filter_valid_purchases(typed_lines)
        .groupBy("supplier_type", "product", "invoice_date")
        .agg(max_by("price", struct("doc_id", "line_no")).alias("price"))
    )
    window = Window.partitionBy("supplier_type", "product").orderBy("invoice_date")
    lag_cols = {
        "previous_date": lag("invoice_date").over(window),
        "previous_price": lag("price").over(window),
    }
    return (
        daily_prices.withColumns(lag_cols)
        .where("price != previous_price")
        .withColumn(
            "change_ratio",
            expr("double(price - previous_price) / double(previous_price)"),
        )
    )


def find_cheaper_alternatives(
    typed_lines: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Find purchases for which another supplier billed less on the same day or in the prior ``lookback_days``.

    Avoids a self-join of purchases by tracking, per product and day, the best recent offer and the
    best from a different supplier. One of the two is the best alternative for every purchase.
    """
    purchases = materialize(_filter_valid_purchases(typed_lines))
    join_keys = ["product", "invoice_date"]
    offers = purchases.groupBy(*join_keys, "supplier_type").agg(
        F.min("price").alias("price")
    )
    lookback_window = (
        Window.partitionBy("product")
        .orderBy(unix_date("invoice_date"))
        .rangeBetween(-lookback_days, 0)
    )
    runner_up_expr = "array_min(filter(recent, offer -> offer.supplier_type != best.supplier_type)) AS rival"
    best_offers = (
        top_per_key(offers, join_keys, ["price", "supplier_type"], 2)
        .withColumn(
            "recent",
            collect_list(struct("price", "supplier_type")).over(lookback_window),
        )
        .where("place = 1")
        .withColumn("best", array_min("recent"))
        .selectExpr(*join_keys, "best", runner_up_expr)
    )
    return (
        purchases.join(best_offers, join_keys)
        .withColumn(
            "other", expr("if(best.supplier_type = supplier_type, rival, best)")
        )
        .where("other.price < price")
        .selectExpr(
            "doc_id",
            "line_no",
            "product",
            "supplier_type",
            "price",
            "other.supplier_type AS best_supplier",
            "other.price AS best_price",
            f"CAST((price - other.price) * qty AS {SUM_TYPE}) AS saving",
        )
    )


def compute_median_prices(priced_lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and the exact lower ``median_price`` per product.

    A price histogram locates the bucket containing the median, so only that bucket needs sorting.
    """
    price_counts = priced_lines.groupBy("product", "price").agg(
        count("*").alias("at_price")
    )
    price_counts = price_counts.withColumn(
        "band", floor(col("price") / _PRICE_BAND_WIDTH)
    )
    product_window = Window.partitionBy("product")
    median_buckets = (
        price_counts.groupBy("product", "band")
        .agg(F.sum("at_price").alias("in_band"))
        .withColumns(
            {
                "line_count": F.sum("in_band").over(product_window),
                "below_band": F.sum("in_band").over(product_window.orderBy("band"))
                - col("in_band"),
            }
        )
        .where(
            "2 * below_band < line_count AND 2 * (below_band + in_band) >= line_count"
        )
    )
    return (
        price_counts.join(median_buckets, ["product", "band"])
        .withColumn(
            "up_to_price",
            col("below_band") + F.sum("at_price").over(product_window.orderBy("price")),
        )
        .where(
            "2 * (up_to_price - at_price) < line_count AND 2 * up_to_price >= line_count"
        )
        .selectExpr("product", "line_count", "price AS median_price")
    )


def find_price_outliers(
    typed_lines: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find lines priced at least ``factor`` times above or below their product's median.

    Products with fewer than ``min_lines`` priced lines are skipped.
    """
    priced_lines = materialize(typed_lines.where("product IS NOT NULL AND price > 0"))
    medians = compute_median_prices(priced_lines).where(col("line_count") >= min_lines)
    price = col("price")
    median = col("median_price")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        join_aggregate(priced_lines, medians, ["product"])
        .select(
            "doc_id",
            "line_no",
            "product",
            price,
            median,
            "line_count",
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )
