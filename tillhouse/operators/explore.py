"""Data exploration: deterministic samples, column profiles and household timelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.catalogue import enrich_transactions, join_product_labels
from tillhouse.operators.exposure import flag_exposure
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.relational import take_ordered, union_with_label


def sample_rows(df: DataFrame, order_by: Sequence[str], n: int = 1000) -> DataFrame:
    """Return the first ``n`` rows, nulls last. All other columns break ties for determinism."""
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in order_by),
    ]
    return take_ordered(df, [asc_nulls_last(column) for column in sort_cols], n)


def sample_targeted(sales: DataFrame, targets: DataFrame, n: int = 2000) -> DataFrame:
    """Return the first ``n`` lines of targeted households, without repeating them per campaign."""
    households = prepare_for_skew_join(targets.select("household_key").distinct())
    return sample_rows(
        sales.join(households, "household_key", "left_semi"), ["household_key"], n
    )


def sample_cohort(
    sales: DataFrame, targets: DataFrame, households: int = 20, n: int = 20_000
) -> DataFrame:
    """Return up to ``n`` lines for the targeted households with the smallest keys."""
    cohort = sample_rows(
        targets.select("household_key").distinct(), ["household_key"], households
    )
    return sample_targeted(sales, cohort, n)


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's name, type and non-null count, plus the row count, in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            expr("count(*) AS row_count"),
            expr(f"count(`{name}`) AS non_null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def find_first_exposed_household(sales: DataFrame, windows: DataFrame) -> int | None:
    """Return the smallest household key with both purchases and campaign windows, or None."""
    targeted = windows.select("household_key").distinct()
    shoppers = sales.select("household_key").distinct().join(targeted, "household_key")
    return shoppers.agg(F.min("household_key")).first()[0]


def household_timeline(
    sales: DataFrame, products: DataFrame, windows: DataFrame, household_key: int | None
) -> DataFrame:
    """Union one household's flagged purchases and campaign windows, labelled by ``row_kind``."""
    household_filter = col("household_key") == household_key
    household_windows = windows.filter(household_filter)
    purchases = enrich_transactions(sales.filter(household_filter), products).select(
        "household_key", "day", col("commodity_desc").alias("category"), "sales_value"
    )
    dfs_by_kind = {
        "purchase": flag_exposure(purchases, household_windows),
        "window": household_windows,
    }
    return union_with_label(dfs_by_kind, "row_kind")


def coverage_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the line count, household count, day span and uncategorised line count of sales."""
    household_stats = (
        join_product_labels(sales, products, "category")
        .groupBy("household_key")
        .agg(
            F.sum("copies").alias("lines"),
            F.sum(when(isnull("category"), col("copies"))).alias("uncategorised"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return household_stats.agg(
        zeroifnull(F.sum("lines")).alias("line_count"),
        count("*").alias("household_count"),
        (F.max("last_day").cast("int") - F.min("first_day")).alias("day_span"),
        zeroifnull(F.sum("uncategorised")).alias("uncategorised_lines"),
    )
