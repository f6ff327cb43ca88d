"""Join product catalogue labels onto sales lines.

If a product has conflicting catalogue rows, its sales lines are counted once per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.labels import CATCHALL_CATEGORIES, is_in_ignore_case
from tillhouse.functions.money import cents
from tillhouse.operators.joins import lookup_join


def enrich_transactions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add department, category and sub-category to each line, or nulls for unmatched products."""
    label_cols = ["department", "commodity_desc", "sub_commodity_desc"]
    enriched = sales.join(
        products.select("product_id", *label_cols), "product_id", "left"
    )
    return enriched.select(*sales.columns, *label_cols)


def get_known_categories(products: DataFrame) -> DataFrame:
    """Return each product's distinct ``category`` values, excluding unknown and catch-all ones."""
    return (
        products.filter("is_unknown_product = 0")
        .selectExpr("product_id", "commodity_desc AS category")
        .filter(~is_in_ignore_case("category", CATCHALL_CATEGORIES))
        .distinct()
    )


def count_product_labels(products: DataFrame, *label_cols: str) -> DataFrame:
    """Count catalogue rows per product and combination of ``label_cols``, as ``copies``.

    ``category`` is an alias for ``commodity_desc``.
    """
    return (
        products.withColumnRenamed("commodity_desc", "category")
        .groupBy("product_id", *label_cols)
        .agg(count("*").alias("copies"))
    )


def join_product_labels(
    sales: DataFrame, products: DataFrame, *label_cols: str
) -> DataFrame:
    """Left join product labels onto sales lines for aggregation, with nulls for unmatched products.

    Catalogue rows with identical labels do not fan out the join; their count becomes the line's
    weight, ``copies``.
    """
    joined = sales.join(
        count_product_labels(products, *label_cols), "product_id", "left"
    )
    return joined.fillna({"copies": 1})


def inner_join_product_labels(
    sales: DataFrame, products: DataFrame, *label_cols: str
) -> DataFrame:
    """Join labels as in ``join_product_labels``, but drop lines with no matching product."""
    return lookup_join(
        sales, count_product_labels(products, *label_cols), ["product_id"]
    )


def sum_weighted_cents(amount_col: str) -> Column:
    """Sum an amount in cents over labelled lines, weighted by ``copies``."""
    return F.sum(cents(amount_col) * col("copies"))
