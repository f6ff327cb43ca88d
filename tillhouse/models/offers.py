"""Personalised coupon offers: recommend products that a household has not bought yet.

A product's score for a household is its buyer count times the household's affinity for its
category. Only the best sellers in each of the household's categories and the overall best sellers
can rank highest. The exact top offers therefore come from short candidate lists, which avoids a
cross join of households with the whole catalogue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    try_divide,
    xxhash64,
)

from tillhouse.functions.days import CALENDAR_DAYS, is_in_calendar
from tillhouse.functions.labels import flag
from tillhouse.operators.catalogue import get_known_categories
from tillhouse.operators.joins import lookup_join, prepare_for_skew_join
from tillhouse.operators.relational import union_all, compute_value_ranks
from tillhouse.sources.scratch import materialize

_HOUSEHOLD_PRODUCT_KEY = ["household_key", "product_id"]
_HOUSEHOLD_CATEGORY_KEY = ["household_key", "category"]
_TIE_BREAK_BITS = 20
# The last thirteen weeks of the calendar are held out for testing.
LAST_HISTORY_DAY = CALENDAR_DAYS - 91


def _add_product_rank(
    products: DataFrame, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each product's 1-based rank by ``order``, without sorting a whole group in one task."""
    offsets = compute_value_ranks(products, "order", by).select(
        *by, "order", "rows_below"
    )
    tie_rank = row_number().over(Window.partitionBy(*by, "order").orderBy("product_id"))
    ranked = products.join(offsets, [*by, "order"]).withColumn(
        rank_col, col("rows_below") + tie_rank
    )
    return materialize(ranked.drop("rows_below"), "ranked-products")


def _rank_best_sellers(history: DataFrame) -> DataFrame:
    """Rank products by descending ``buyers``, hashing the id to spread out the many ties."""
    sort_key = pmod(xxhash64("product_id"), 2**_TIE_BREAK_BITS) - shiftleft(
        "buyers", _TIE_BREAK_BITS
    )
    products = history.groupBy("product_id", "category").agg(count("*").alias("buyers"))
    return _add_product_rank(
        _add_product_rank(products.withColumn("order", sort_key), "overall"),
        "place",
        ["category"],
    )


def _select_top_offers(
    history: DataFrame, num_offers: int, prior_products: float
) -> DataFrame:
    products = _rank_best_sellers(history)
    category_counts = history.groupBy(*_HOUSEHOLD_CATEGORY_KEY).agg(
        count("*").alias("in_category")
    )
    household_totals = category_counts.groupBy("household_key").agg(
        F.sum("in_category").alias("in_all")
    )
    category_shares = products.groupBy("category").agg(
        try_divide(F.sum("buyers"), lit(history.count())).alias("share")
    )
    # Floored at 1, which is also the affinity for a category the household has not bought from.
    affinity = f"greatest((in_category + {prior_products}) / (in_all * share + {prior_products}), 1)"
    category_candidates = (
        category_counts.join(household_totals, "household_key")
        .join(prepare_for_skew_join(category_shares), "category")
        .withColumn("taste", expr(affinity))
        .filter("taste > 1")
        .withColumn("place", explode(sequence(lit(1), col("in_category") + num_offers)))
        .join(products, ["category", "place"])
        .selectExpr(*_HOUSEHOLD_PRODUCT_KEY, "buyers * taste AS chance")
    )
    overall_candidates = (
        household_totals.withColumn(
            "overall", explode(sequence(lit(1), col("in_all") + num_offers))
        )
        .join(products, "overall")
        .selectExpr(*_HOUSEHOLD_PRODUCT_KEY, "double(buyers) AS chance")
    )
    rank_window = Window.partitionBy("household_key").orderBy(
        desc("chance"), "product_id"
    )
    # Exclude past purchases in the aggregation, since an anti join would also sort both sides.
    purchased = history.filter("household_key IS NOT NULL").selectExpr(
        *_HOUSEHOLD_PRODUCT_KEY, "true AS is_bought"
    )
    return (
        union_all([category_candidates, overall_candidates, purchased])
        .groupBy(*_HOUSEHOLD_PRODUCT_KEY)
        .agg(F.max("chance").alias("chance"), F.max("is_bought").alias("is_bought"))
        .filter("is_bought IS NULL")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= num_offers)
    )


def recommend_products(
    sales: DataFrame,
    products: DataFrame,
    last_history_day: int = LAST_HISTORY_DAY,
    num_offers: int = 10,
    prior_products: float = 3,
) -> DataFrame:
    """Return each household's top new products, ranked by ``position``, with a ``hit`` flag.

    Only lines with a positive value, a day within the calendar and a known category are used.
    Offers are based on lines up to ``last_history_day``, and a hit is an offer bought after it.
    Affinity is the ratio of the household's product count in a category to the count expected from
    its total, with ``prior_products`` added to both to smooth the effect of a single purchase.
    """
    by_product = get_known_categories(products).groupBy("product_id")
    categories = by_product.agg(F.min("category").alias("category"))
    valid_sales = sales.filter(is_in_calendar("day") & (col("sales_value") > 0))
    purchases = materialize(
        lookup_join(valid_sales, categories, ["product_id"])
        .groupBy(*_HOUSEHOLD_PRODUCT_KEY, "category")
        .agg(F.min("day").alias("first_day")),
        "purchases",
    )
    is_history = col("first_day") <= last_history_day
    return (
        _select_top_offers(purchases.filter(is_history), num_offers, prior_products)
        .join(purchases.filter(~is_history), _HOUSEHOLD_PRODUCT_KEY, "left")
        .withColumn("hit", flag(isnotnull("first_day")))
        .select("household_key", "position", "product_id", "hit")
    )
