"""Coupon reports: purchases matched to redemptions, and families of overlapping coupons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tillhouse.functions.money import cents, from_cents
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import prepare_lookup, prepare_for_skew_join
from tillhouse.operators.relational import union_all
from tillhouse.sources.scratch import materialize


def redemption_purchase_match(
    redemptions: DataFrame, coupons: DataFrame, sales: DataFrame
) -> DataFrame:
    """Match each redemption to the coupon-eligible sales lines of the same household and day.

    Matches are the intersection of the coupon's products and the products purchased that day.
    Either set can be huge (a store-wide coupon or a shared loyalty card), so each redemption is
    joined to its smaller set first and then to the other, which limits fan-out.
    """
    visit_key = ["household_key", "day"]
    coupon_key = ["coupon_upc", "campaign"]
    daily_purchases = sales.groupBy(*visit_key, "product_id").agg(
        count("*").alias("lines"),
        F.sum(cents("sales_value")).alias("spend"),
        F.sum(cents("coupon_disc")).alias("coupon_disc"),
        F.min("basket_id").alias("basket_id"),
    )
    redemption_days = prepare_lookup(redemptions.select(*visit_key).distinct())
    purchases = materialize(
        daily_purchases.join(redemption_days, visit_key, "left_semi"), "purchases"
    )

    eligible_counts = prepare_for_skew_join(
        coupons.groupBy(*coupon_key).agg(count("*").alias("offered"))
    )
    purchased_counts = prepare_for_skew_join(
        purchases.groupBy(*visit_key).agg(count("*").alias("bought"))
    )
    redemptions_with_counts = prepare_for_skew_join(
        redemptions.join(eligible_counts, coupon_key).join(purchased_counts, visit_key)
    )
    coupon_candidates = redemptions_with_counts.filter("offered <= bought").join(
        coupons, coupon_key
    )
    purchase_candidates = redemptions_with_counts.filter("offered > bought").join(
        purchases, visit_key
    )
    matches = [
        coupon_candidates.join(purchases, [*visit_key, "product_id"]),
        purchase_candidates.join(coupons, [*coupon_key, "product_id"], "left_semi"),
    ]
    return (
        union_all([redemptions, *matches])
        .groupBy(*visit_key, *coupon_key)
        .agg(
            zeroifnull(F.sum("lines")).alias("matched_lines"),
            from_cents(F.sum("spend")).alias("matched_spend"),
            from_cents(F.sum("coupon_disc")).alias("matched_coupon_disc"),
            F.min("basket_id").alias("first_basket_id"),
        )
    )


def coupon_families(coupons: DataFrame) -> DataFrame:
    """Group coupons that share products, directly or transitively, under their minimum UPC.

    Coupons in a family cannot be measured independently. Each coupon is linked only to the minimum
    UPC for each of its products. This yields the same connected components as linking every pair,
    with at most one edge per input row.
    """
    coupon_products = coupons.filter("coupon_upc != ''").select(
        "coupon_upc", "product_id"
    )
    min_coupons = coupon_products.groupBy("product_id").agg(
        F.min("coupon_upc").alias("node")
    )
    edges = (
        coupon_products.join(prepare_for_skew_join(min_coupons), "product_id")
        .drop("product_id")
        .distinct()
    )
    components = connected_components(edges)
    product_counts = min_coupons.groupBy("node").agg(count("*").alias("products"))
    families = (
        components.join(product_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("family"),
            count("*").alias("family_coupons"),
            F.sum("products").alias("family_products"),
        )
    )
    family_members = components.join(prepare_for_skew_join(families), "component").drop(
        "component"
    )
    return family_members.withColumnRenamed("node", "coupon_upc")
