"""Diagnostic queries that show the keys, weeks and raw values that caused a check to fail."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.days import day_to_week
from tillhouse.functions.money import cents, from_cents
from tillhouse.functions.parsing import parse_column, parse_integer
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.relational import union_with_label, union_all
from tillhouse.quality.checks import FAIL, PASS, TableContract
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import Feed
from tillhouse.sources.scratch import materialize


def _find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Find duplicate keys. Duplicates are rare, so only hashes are shuffled to find candidates."""
    hashed = df.withColumn("key_hash", xxhash64(*key_columns))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    key_parts = (
        coalesce(col(column).cast("string"), lit("")) for column in key_columns
    )
    return (
        lookup_join(
            hashed,
            materialize(duplicate_hashes, "repeated-keys"),
            ["key_hash"],
            "left_semi",
        )
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
        .select(
            concat_ws("|", *key_parts).alias("key_text"), "row_count", "version_count"
        )
    )


def duplicate_keys(
    tables: Mapping[str, DataFrame], contracts: Sequence[TableContract]
) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct row versions.

    One version means exact duplicates; more than one means conflicting rows. Key columns are
    concatenated with ``|``, with nulls rendered as empty strings.
    """
    spark = tables[contracts[0].table].sparkSession
    duplicates = run_concurrently(
        spark,
        lambda contract: _find_duplicate_keys(tables[contract.table], contract.key),
        contracts,
    )
    return union_with_label(
        {contract.table: df for contract, df in zip(contracts, duplicates)},
        "table_name",
    )


def orphan_keys(
    tables: Mapping[str, DataFrame], contracts: Iterable[TableContract]
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count.

    Missing values are first identified among the distinct values, and only their rows are counted.
    A table that is cleansed on read then only has to deduplicate those few rows.
    """
    foreign_keys = [
        (contract.table, *fk)
        for contract in contracts
        for fk in contract.parents.items()
    ]
    parent_refs = list(
        dict.fromkeys((column, parent) for _, column, parent in foreign_keys)
    )
    spark = tables[foreign_keys[0][0]].sparkSession

    def materialize_parent_keys(column: str, parent: str) -> DataFrame:
        return materialize(tables[parent].select(column).distinct(), "parent-keys")

    parent_keys = dict(
        zip(
            parent_refs,
            run_concurrently(
                spark, lambda ref: materialize_parent_keys(*ref), parent_refs
            ),
        )
    )

    def count_orphans(table: str, column: str, parent: str) -> DataFrame:
        fk_values = tables[table].select(column).filter(isnotnull(column))
        # Use a sort-merge left join: Spark would otherwise broadcast millions of highly compressed
        # keys, and would push an anti join below the aggregation, where it processes every row.
        known_keys = (
            parent_keys[column, parent].withColumn("is_known", lit(True)).hint("merge")
        )
        missing_keys = (
            fk_values.distinct()
            .join(known_keys, column, "left")
            .filter("is_known IS NULL")
        )
        return (
            lookup_join(fk_values, missing_keys.select(column), [column], "left_semi")
            .groupBy(column)
            .agg(count("*").alias("row_count"))
            .select(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                col(column).cast("string").alias("missing_value"),
                "row_count",
            )
        )

    return union_all(
        run_concurrently(spark, lambda fk: count_orphans(*fk), foreign_keys)
    )


def reconcile_weekly_sales(
    bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    """Compare weekly row counts and sales totals across layers to locate discrepancies.

    A week passes when gold equals silver. Unparseable weeks are grouped into one null row.
    """
    sales_cents = cents("sales_value").alias("cents")
    layers = {
        "bronze": bronze_df.select(
            parse_integer("week_no", "smallint").alias("week_no")
        ),
        "silver": silver_df.select("week_no", sales_cents),
        "gold": gold_df.select("week_no", sales_cents),
    }

    def aggregate_by_week(layer: str, df: DataFrame) -> DataFrame:
        sales_aggs = (
            [F.sum("cents").alias(f"{layer}_cents")] if "cents" in df.columns else []
        )
        return df.groupBy("week_no").agg(count("*").alias(f"{layer}_rows"), *sales_aggs)

    weekly_by_layer = union_all(
        aggregate_by_week(layer, df) for layer, df in layers.items()
    )
    totals = weekly_by_layer.groupBy("week_no").agg(
        *(
            zeroifnull(F.sum(f"{layer}_rows")).alias(f"{layer}_rows")
            for layer in layers
        ),
        from_cents(F.sum("silver_cents")).alias("silver_sales"),
        from_cents(F.sum("gold_cents")).alias("gold_sales"),
    )
    is_reconciled = expr("gold_rows = silver_rows AND gold_sales = silver_sales")
    return totals.withColumn("status", when(is_reconciled, PASS).otherwise(FAIL))


def unreadable_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the values that cleansing silently nulls in each of a feed's ``parsed_columns``.

    A value is *missing* if it is null or only spaces, and *unreadable* if it is any other text that
    fails to parse as the column's numeric type; ``example`` is the minimum unreadable value.
    ``rejects_row`` is 1 for required columns, where a null causes the whole row to be dropped.
    """

    def profile_column(column: str) -> Column:
        is_missing = expr(f"coalesce(trim({column}), '') = ''")
        invalid_value = when(
            ~is_missing & parse_column(column, feed.types[column]).isNull(), col(column)
        )
        return struct(
            lit(column).alias("column_name"),
            lit(int(column in feed.required)).alias("rejects_row"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_values"),
            count(invalid_value).alias("unreadable_values"),
            F.min(invalid_value).alias("example"),
        )

    column_profiles = array(*map(profile_column, feed.parsed_columns))
    return raw_df.agg(column_profiles.alias("columns")).select(inline("columns"))


def week_offset_fit(sales: DataFrame) -> DataFrame:
    """Count the sales lines whose ``week_no`` matches each candidate calendar ``week_offset``.

    Placement dates are derived from the date dimension's weeks, so they are shifted unless the
    configured offset is the best-fitting one.
    """
    week_matches = day_to_week(col("day"), col("week_offset")) == col("week_no")
    return (
        sales.dropna(subset=["day", "week_no"])
        .groupBy("day", "week_no")
        .agg(count("*").alias("lines"))
        .withColumn("week_offset", expr("explode(sequence(0, 6))"))
        .groupBy("week_offset")
        .agg(
            F.sum("lines").alias("dated_lines"),
            F.sum(when(week_matches, col("lines")).otherwise(0)).alias(
                "matching_lines"
            ),
        )
        .withColumn("match_rate", col("matching_lines") / col("dated_lines"))
    )
