"""Campaign lift: the change in a household's category spend while campaigns target it.

Each sales line belongs to the *campaign* period or the *baseline*, which includes undated lines.
Three lift definitions compare the two periods for each household-category pair:

``raw_lift``
    The difference in total spend. It mostly reflects which period is longer.
``household_day_lift``
    The difference in spend per active day (a day on which the household bought anything).
``fact_campaign_lift``
    The difference in spend per purchase day (a day on which it bought that category).

All three can be derived from ``pair_totals``, and the first two also from the cheaper
``aggregate_pair_spend``. They are descriptive rather than causal, as there is no control group;
see ``reports.campaigns`` and ``models.effects`` for adjusted estimates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    desc,
    flatten,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    nvl2,
    signum,
    size,
    when,
    zeroifnull,
)

from tillhouse.functions.labels import CATCHALL_CATEGORIES, flag, is_in_ignore_case
from tillhouse.functions.money import (
    RATE_TYPE,
    cents,
    from_cents,
    from_micros,
    micros_per_period,
)
from tillhouse.operators.catalogue import (
    inner_join_product_labels,
    sum_weighted_cents,
    join_product_labels,
)
from tillhouse.operators.exposure import flag_daily_totals, flag_exposure, shopping_days
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.operators.relational import union_with_label, rank_top_k

PAIR_KEY = ("household_key", "category")
# Maps each period name to its in_campaign value.
PERIODS = {"baseline": 0, "campaign": 1}
# Rates based on fewer days than this in either period are too noisy to report.
MIN_DAYS = 5


def _aggregate_per_period(agg_func: str, column: str, name: str) -> list[Column]:
    """Build one conditional SQL aggregate of ``column`` per period, named ``<period>_<name>``."""
    return [
        F.expr(
            f"{agg_func}(IF(in_campaign = {flag_value}, {column}, NULL)) AS {period}_{name}"
        )
        for period, flag_value in PERIODS.items()
    ]


def aggregate_daily_spend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``spend_cents`` per household, category and day, excluding unknown products.

    Map-side aggregation limits skew: even for a household with a third of all lines, downstream
    cost depends on its number of days rather than its number of lines.
    """
    lines = inner_join_product_labels(sales, products, "category")
    return lines.groupBy(*PAIR_KEY, "day").agg(
        sum_weighted_cents("sales_value").alias("spend_cents")
    )


def period_spend(
    sales: DataFrame, products: DataFrame, windows: DataFrame
) -> DataFrame:
    """Aggregate spend and purchase days per pair and period, keeping null categories."""
    daily_df = flag_daily_totals(aggregate_daily_spend(sales, products), windows)
    return daily_df.groupBy(*PAIR_KEY, "in_campaign").agg(
        from_cents(F.sum("spend_cents")).alias("total_spend"),
        count("day").alias("distinct_days"),
    )


def pair_totals(sales: DataFrame, products: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate ``<period>_cents`` (null if no lines) and purchase ``<period>_days`` per pair."""
    daily_df = flag_daily_totals(aggregate_daily_spend(sales, products), windows)
    return daily_df.groupBy(*PAIR_KEY).agg(
        *_aggregate_per_period("sum", "spend_cents", "cents"),
        *_aggregate_per_period("count", "day", "days"),
    )


def _flag_campaign_spend(lines: DataFrame, windows: DataFrame) -> DataFrame:
    spend_cents = cents("sales_value") * col("copies")
    return flag_exposure(lines.withColumn("spend_cents", spend_cents), windows)


def _spend_aggregates() -> list[Column]:
    return [
        *_aggregate_per_period("sum", "spend_cents", "cents"),
        *_aggregate_per_period("sum", "copies", "lines"),
    ]


def aggregate_pair_spend(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate ``<period>_cents`` and ``<period>_lines`` per pair from category-labelled lines.

    Days are not counted, so this skips the daily aggregation that ``pair_totals`` needs.
    """
    return (
        _flag_campaign_spend(lines, windows)
        .groupBy(*PAIR_KEY)
        .agg(*_spend_aggregates())
    )


def aggregate_pair_spend_and_active_days(
    sales: DataFrame, products: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute the ``aggregate_pair_spend`` and ``with_active_days`` columns in one sales scan.

    Grouping sets aggregate per pair and per household-day in the same pass, so even a heavily
    skewed household yields only one row per category and one per day. Unknown products have a null
    category.
    """
    lines = _flag_campaign_spend(
        join_product_labels(sales, products, "category"), windows
    )
    totals_df = lines.groupingSets(
        [PAIR_KEY, ("household_key", "day")], *PAIR_KEY, "day"
    ).agg((grouping("day") == 1).alias("is_pair"), *_spend_aggregates())

    def count_active_days(period: str) -> Column:
        day_count = count(when(col(f"{period}_lines") > 0, col("day")))
        return nvl2(
            f"{period}_cents",
            day_count.over(Window.partitionBy("household_key")),
            lit(0),
        )

    with_days_df = totals_df.withColumns(
        {f"{period}_active_days": count_active_days(period) for period in PERIODS}
    )
    return with_days_df.filter("is_pair").drop("is_pair", "day")


def with_active_days(
    totals_df: DataFrame, sales: DataFrame, windows: DataFrame
) -> DataFrame:
    """Add ``<period>_active_days``, the household's number of shopping days, to pair totals.

    The count is 0 for a period in which the pair has no lines. Days are counted in a separate job
    so that no task holds the sort buffers and hash tables of both join sides at once.
    """
    active_days_df = (
        flag_daily_totals(shopping_days(sales), windows)
        .groupBy("household_key")
        .agg(*_aggregate_per_period("count", "day", "active_days"))
    )
    return lookup_join(
        totals_df, active_days_df, ["household_key"], "left"
    ).withColumns(
        {
            f"{period}_active_days": F.expr(
                f"nvl2({period}_cents, {period}_active_days, 0)"
            )
            for period in PERIODS
        }
    )


def _spend_per_day(period: str, days: str) -> Column:
    return micros_per_period(f"{period}_cents", f"{period}_{days}")


def _lift_per_day(days: str) -> Column:
    return from_micros(
        _spend_per_day("campaign", days) - _spend_per_day("baseline", days)
    )


def _total_lift() -> Column:
    return from_cents(zeroifnull("campaign_cents") - zeroifnull("baseline_cents"))


def _has_min_days(days: str, min_days: int) -> Column:
    return least(*(f"{period}_{days}" for period in PERIODS)) >= min_days


def _per_day_columns(days: str) -> list[Column]:
    """Build each period's spend, days and rate, plus the lift, dividing by ``<period>_<days>``."""
    columns = []
    for period in PERIODS:
        columns += [
            from_cents(f"{period}_cents").alias(f"{period}_spend"),
            col(f"{period}_{days}").alias(f"{period}_days"),
        ]
    for period in PERIODS:
        columns.append(
            from_micros(_spend_per_day(period, days)).alias(f"{period}_spend_per_day")
        )
    return [*columns, _lift_per_day(days).alias("lift_per_day")]


def compute_category_day_lift(
    totals_df: DataFrame,
    min_days: int = MIN_DAYS,
    catchall_categories: Sequence[str] = CATCHALL_CATEGORIES,
) -> DataFrame:
    """Compute ``fact_campaign_lift`` rows from precomputed pair totals."""
    return totals_df.filter(_has_min_days("days", min_days)).select(
        *PAIR_KEY,
        *_per_day_columns("days"),
        flag(is_in_ignore_case("category", catchall_categories)).alias(
            "is_catchall_category"
        ),
    )


def fact_campaign_lift(
    sales: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    min_days: int = MIN_DAYS,
    catchall_categories: Sequence[str] = CATCHALL_CATEGORIES,
) -> DataFrame:
    """Compute lift per purchase day for pairs with at least ``min_days`` such days in both periods.

    Rates are truncated to six decimals before they are subtracted. Catch-all categories are
    flagged and kept. Untargeted households have no campaign days, so their lines are filtered out
    before the shuffle.
    """
    if min_days > 0:
        sales = prefilter_by_keys(sales, windows.select("household_key"))
    return compute_category_day_lift(
        pair_totals(sales, products, windows), min_days, catchall_categories
    )


def raw_lift(totals_df: DataFrame) -> DataFrame:
    """Compute campaign spend minus baseline spend for each pair with a non-null category."""
    return totals_df.filter("category IS NOT NULL").select(
        *PAIR_KEY,
        *(from_cents(f"{period}_cents").alias(f"{period}_spend") for period in PERIODS),
        _total_lift().alias("lift"),
    )


def household_day_lift(totals_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute lift per active day from ``with_active_days`` output, excluding null categories."""
    return totals_df.filter("category IS NOT NULL").select(
        *PAIR_KEY,
        *_per_day_columns("active_days"),
        flag(_has_min_days("active_days", min_days)).alias("is_reliable"),
    )


def reliable_lift(lift_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Filter ``household_day_lift`` to rows with at least ``min_days`` days in both periods."""
    return lift_df.filter(_has_min_days("days", min_days)).drop("is_reliable")


def reliability_summary(lift_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Count all pairs, and those kept and dropped by the ``min_days`` threshold."""
    is_reliable = _has_min_days("days", min_days)
    return lift_df.agg(
        count("*").alias("total_pairs"),
        count_if(is_reliable).alias("reliable_pairs"),
        count_if(~is_reliable).alias("dropped_pairs"),
    )


def denominator_histogram(lift_df: DataFrame, k: int = 10) -> DataFrame:
    """Count pairs for each of the ``k`` smallest ``campaign_days`` values."""
    counts_df = lift_df.groupBy("campaign_days").agg(count("*").alias("pair_count"))
    return counts_df.orderBy("campaign_days").limit(k)


def extremes(lift_df: DataFrame, sort_col: str, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` pairs, breaking ties by ascending household and category."""
    tiebreakers = [asc_nulls_last(column) for column in PAIR_KEY]
    ranked_dfs = {
        "top": rank_top_k(lift_df, [desc(sort_col), *tiebreakers], k),
        "bottom": rank_top_k(lift_df, [asc(sort_col), *tiebreakers], k),
    }
    return union_with_label(ranked_dfs, "direction")


def rank_lift(totals_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` pairs per lift definition, from ``with_active_days`` output.

    ``totals_df`` is scanned six times, so materialize it first.
    """
    lift_dfs = {
        "raw": raw_lift(totals_df).select(*PAIR_KEY, col("lift").cast(RATE_TYPE)),
        "household_day": household_day_lift(totals_df).selectExpr(
            *PAIR_KEY, "lift_per_day AS lift"
        ),
        "category_day": compute_category_day_lift(totals_df).selectExpr(
            *PAIR_KEY, "lift_per_day AS lift"
        ),
    }
    return union_with_label(
        {name: extremes(df, "lift", k) for name, df in lift_dfs.items()}, "measure"
    )


def lift_definitions_compared(
    totals_df: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compare the three lift definitions where all apply, from ``with_active_days`` output."""
    lift_exprs = {
        "total_lift": _total_lift(),
        "lift_per_shopping_day": _lift_per_day("active_days"),
        "lift_per_purchase_day": _lift_per_day("days"),
    }
    signs = [signum(name) for name in lift_exprs]
    return (
        totals_df.filter(isnotnull("category") & _has_min_days("days", min_days))
        .select(*PAIR_KEY, *(expr.alias(name) for name, expr in lift_exprs.items()))
        .withColumn("signs_agree", flag(least(*signs) == greatest(*signs)))
    )


def running_totals(
    sales: DataFrame, products: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute pair totals that can be merged incrementally. ``sales`` may be a stream.

    Distinct day counts are not additive, since two batches may share a day, so each period stores
    its days in ``<period>_day_set``. Each day is stored once, however many lines the pair has.
    Untargeted households are excluded because they can never have a lift.
    """
    targeted_df = windows.select("household_key").distinct()
    sales = sales.select("household_key", "day", "product_id", "sales_value")
    sales = lookup_join(sales, targeted_df, ["household_key"], "left_semi")
    lines = _flag_campaign_spend(
        inner_join_product_labels(sales, products, "category"), windows
    )
    return lines.groupBy(*PAIR_KEY).agg(
        *_aggregate_per_period("sum", "spend_cents", "cents"),
        *_aggregate_per_period("collect_set", "day", "day_set"),
    )


def merge_running_totals(partial_totals_df: DataFrame) -> DataFrame:
    """Merge the ``running_totals`` of several batches into one row per pair."""
    agg_exprs = []
    for period in PERIODS:
        day_sets = collect_set(f"{period}_day_set")
        agg_exprs += [
            F.sum(f"{period}_cents").alias(f"{period}_cents"),
            array_distinct(flatten(day_sets)).alias(f"{period}_day_set"),
        ]
    return partial_totals_df.groupBy(*PAIR_KEY).agg(*agg_exprs)


def compute_running_lift(
    running_totals_df: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute ``fact_campaign_lift`` rows from ``running_totals`` output."""
    day_counts = {
        f"{period}_days": size(f"{period}_day_set").cast("bigint") for period in PERIODS
    }
    return compute_category_day_lift(
        running_totals_df.withColumns(day_counts), min_days
    )
