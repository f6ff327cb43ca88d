"""Post-promotion analysis: net sales lift and repeat purchase rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    product,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions.days import is_in_calendar
from tillhouse.functions.money import cents, from_cents
from tillhouse.operators.cleanse import PLACEMENT_KEY
from tillhouse.operators.joins import prepare_lookup, prepare_for_skew_join
from tillhouse.reports.placements import (
    CHANNELS,
    get_promotion_flags,
    with_promotion_flags,
)
from tillhouse.sources.scratch import materialize

_PRODUCT_STORE_KEY = ["product_id", "store_id"]
_CATEGORY_STORE_KEY = ["category", "store_id"]
_FLAG_COLUMNS = ["in_campaign", *CHANNELS]


def find_promotion_runs(placements: DataFrame) -> DataFrame:
    """Return the bounds of each run of consecutive promoted weeks per product and store."""
    week_window = Window.partitionBy(*_PRODUCT_STORE_KEY).orderBy("week_no")
    return (
        get_promotion_flags(placements)
        .select(*PLACEMENT_KEY)
        .distinct()
        .withColumn("run", col("week_no") - row_number().over(week_window))
        .groupBy(*_PRODUCT_STORE_KEY, "run")
        .agg(F.min("week_no").alias("first_week"), F.max("week_no").alias("last_week"))
        .drop("run")
    )


def _collect_spend_by_week(
    weekly_sales: DataFrame, key_columns: list[str], output_column: str
) -> DataFrame:
    spend_by_week = map_from_entries(collect_list(struct("week_no", "cents")))
    return weekly_sales.groupBy(*key_columns).agg(spend_by_week.alias(output_column))


def promotion_post_event_analysis(
    sales: DataFrame, placements: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each promotion run's lift, net of the post-promotion dip and cannibalization.

    The "before" and "after" periods are adjacent to the run and equal to it in length. Rivals are
    the store's other products in the same category (the first alphabetically if the catalogue lists
    several). Rival spend is null for a product with no category. Any spend is null if its period
    includes a week with no sales in any store.
    """
    known_products = products.filter("is_unknown_product = 0").groupBy("product_id")
    categories = prepare_lookup(
        known_products.agg(F.min("commodity_desc").alias("category"))
    )
    weekly_sales = materialize(
        sales.filter("week_no IS NOT NULL")
        .groupBy(*PLACEMENT_KEY)
        .agg(F.sum(cents("sales_value")).alias("cents"))
        .withColumn("week_no", col("week_no").cast("int")),
        "weekly-sales",
    )
    # week_no is a smallint in the source, which bounds the size of this list and each map below.
    observed_weeks = weekly_sales.agg(collect_set("week_no")).first()[0]
    weekly_category_sales = (
        weekly_sales.join(categories, "product_id")
        .groupBy(*_CATEGORY_STORE_KEY, "week_no")
        .agg(F.sum("cents").alias("cents"))
    )

    def sum_period_spend(map_column: str, period_offset: int) -> Column:
        first_week = col("first_week").cast("int")
        last_week = col("last_week").cast("int")
        week_shift = period_offset * (last_week - first_week + 1)

        def get_week_spend(week: Column) -> Column:
            spend_cents = coalesce(try_element_at(map_column, week), lit(0))
            return when(week.isin(observed_weeks), spend_cents)

        weeks = sequence(first_week + week_shift, last_week + week_shift)
        total_spend = aggregate(
            weeks, lit(0).cast("bigint"), lambda acc, week: acc + get_week_spend(week)
        )
        # Fast path: F.aggregate is interpreted row by row, while a single-week lookup uses codegen.
        return when(
            first_week == last_week, get_week_spend(first_week + period_offset)
        ).otherwise(total_spend)

    product_spend = {
        "spend_before": sum_period_spend("shelf_sales", -1),
        "spend_during": sum_period_spend("shelf_sales", 0),
        "spend_after": sum_period_spend("shelf_sales", 1),
    }
    rival_spend = {
        "rival_before": sum_period_spend("aisle_sales", -1) - col("spend_before"),
        "rival_during": sum_period_spend("aisle_sales", 0) - col("spend_during"),
    }
    net_lift = expr(
        "spend_during + spend_after - 2 * spend_before + rival_during - rival_before"
    )
    amount_columns = [*product_spend, *rival_spend, "net_lift"]
    return (
        find_promotion_runs(placements)
        .join(
            _collect_spend_by_week(weekly_sales, _PRODUCT_STORE_KEY, "shelf_sales"),
            _PRODUCT_STORE_KEY,
            "left",
        )
        .withColumns(product_spend)
        .join(categories, "product_id", "left")
        .join(
            prepare_for_skew_join(
                _collect_spend_by_week(
                    weekly_category_sales, _CATEGORY_STORE_KEY, "aisle_sales"
                )
            ),
            _CATEGORY_STORE_KEY,
            "left",
        )
        .withColumns(
            {
                name: when(isnotnull("category"), rival_spend[name])
                for name in rival_spend
            }
        )
        .withColumn("net_lift", net_lift)
        .withColumns(
            {name: when(isnotnull(name), from_cents(name)) for name in amount_columns}
        )
        .select(
            *_PRODUCT_STORE_KEY, "first_week", "last_week", "category", *amount_columns
        )
    )


def trial_repeat_curves(
    sales: DataFrame, campaign_windows: DataFrame, placements: DataFrame
) -> DataFrame:
    """Estimate time to repeat purchase, grouped by the promotions active at the first purchase.

    Only lines with a positive value and a day within the calendar are included. A trial's
    ``duration`` runs to the household's next purchase of the product, or is right-censored at the
    last observed day. ``repeat_share`` is the Kaplan-Meier estimate of the share of trials repeated
    within that many days.
    """
    purchase_key = ["household_key", "product_id"]
    sales_lines = sales.filter(is_in_calendar("day") & (col("sales_value") > 0))
    sales_lines = sales_lines.select("household_key", "day", *PLACEMENT_KEY)
    purchase_window = Window.partitionBy(*purchase_key).orderBy("day")
    # At most two rows per combination of flags and day, so the window partitions below stay small.
    trials = (
        with_promotion_flags(sales_lines, campaign_windows, placements)
        .groupBy(*purchase_key, "day")
        .agg(*(F.max(name).alias(name) for name in _FLAG_COLUMNS))
        .withColumn("is_trial", lag("day").over(purchase_window).isNull())
        .withColumn("gap", lead("day").over(purchase_window) - col("day"))
        .groupBy(
            *_FLAG_COLUMNS, "gap", when(isnull("gap"), col("day")).alias("last_bought")
        )
        .agg(count_if("is_trial").alias("trials"))
    )
    cohort_window = Window.partitionBy(*_FLAG_COLUMNS)
    survival_probability = product(expr("1 - repeats / at_risk")).over(
        cohort_window.orderBy("duration")
    )
    return (
        trials.withColumn("waited", expr("max(last_bought) OVER () - last_bought"))
        .filter("trials > 0")
        .groupBy(
            *_FLAG_COLUMNS, coalesce("gap", "waited").cast("int").alias("duration")
        )
        .agg(
            F.sum("trials").alias("trials"),
            expr("sum(nvl2(gap, trials, 0)) AS repeats"),
        )
        .withColumn(
            "at_risk", F.sum("trials").over(cohort_window.orderBy(desc("duration")))
        )
        .withColumn("repeat_share", 1 - survival_probability)
    )
