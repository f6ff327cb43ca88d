"""General DataFrame operations that stay parallel regardless of key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from tillhouse.sources.sizing import get_initial_partitions

_BAND_BITS = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    return get_initial_partitions(df.sparkSession)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, adding each one's name as a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``column_count`` and ``row_count`` of each table."""
    count_dfs = {
        name: df.agg(
            lit(len(df.columns)).alias("column_count"), count("*").alias("row_count")
        )
        for name, df in tables.items()
    }
    return union_with_label(count_dfs, "table_name")


def take_ordered(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``.

    Each task sends its top ``n`` rows to a single final task. A large table has far more input
    splits than the cluster has cores, so they are coalesced first to bound that task's input.
    """
    num_partitions = max(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.coalesce(num_partitions).orderBy(*order_by).limit(n)


def rank_top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(*order_by))
    return take_ordered(df, order_by, k).select(position.alias("position"), "*")


def compute_value_ranks(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact rank of each distinct value of an integer column within each group.

    Returns ``rows_below``, ``rows_equal`` and the group's ``rows_total``. A plain ranking window
    would sort a whole group in one task. Instead, values are bucketed into bands of 65,536
    consecutive integers, each band is ranked independently, and only the per-band counts are
    accumulated across the group.
    """
    band_keys = [*group_cols, "band"]
    value_counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("rows_equal"))
        .withColumn("band", shiftright(value_col, _BAND_BITS))
    )
    group_window = Window.partitionBy(*group_cols)
    band_offsets_df = (
        value_counts_df.groupBy(*band_keys)
        .agg(F.sum("rows_equal").alias("size"))
        .select(
            struct(*band_keys).alias("band_key"),
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("rows_total"),
        )
    )
    cumulative_count = F.sum("rows_equal").over(
        Window.partitionBy(*band_keys).orderBy(value_col)
    )
    return (
        value_counts_df.withColumns(
            {"up_to_value": cumulative_count, "band_key": struct(*band_keys)}
        )
        .join(band_offsets_df, "band_key")
        .withColumn("rows_below", expr("below_band + up_to_value - rows_equal"))
        .select(*group_cols, value_col, "rows_below", "rows_equal", "rows_total")
    )


def add_deciles(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the exact decile of an integer column, 1 to 10. Equal values share a decile."""
    decile = expr("CAST(1 + 10 * rows_below DIV rows_total AS int)")
    return df.join(
        compute_value_ranks(df, value_col).select(value_col, decile.alias(output_col)),
        value_col,
    )


def compute_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group.

    For an even row count, this is the mean of the two middle values.
    """
    rows_below = col("rows_below")
    rows_equal = col("rows_equal")

    def value_at_rank(rank_expr: str) -> Column:
        return F.max(
            when(
                expr(rank_expr).between(rows_below + 1, rows_below + rows_equal),
                col(value_col),
            )
        )

    middle_sum = value_at_rank("(rows_total + 1) DIV 2") + value_at_rank(
        "rows_total DIV 2 + 1"
    )
    return (
        compute_value_ranks(df, value_col, group_cols)
        .groupBy(*group_cols)
        .agg((middle_sum / 2).alias("median"))
    )
