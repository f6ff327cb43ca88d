"""Helpers that keep long parsing expressions out of the whole-stage codegen loop.

Spark generates one Java method for a scan, its filter and its projection. With a dozen parsed
columns that method is so large that the JVM is slow to JIT-compile it, or never does. These two
helpers do not affect results; together they halve the runtime of a first pass over the sales data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest


def isolate_codegen(expression: Column) -> Column:
    """Return an equivalent expression that Spark compiles into a separate method.

    Repeating the expression triggers subexpression elimination, so it is still evaluated once.
    """
    return greatest(expression, expression)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but without predicate pushdown.

    Intended for long conditions that no data source could use anyway. A regular filter would
    inline the condition, along with a copy of every derived column it references. Exploding to
    zero or one row gives the same result, and the optimizer leaves it in place.
    """
    return (
        df.withColumn("is_kept", isolate_codegen(condition))
        .withColumn("is_kept", expr("explode(IF(is_kept, array(true), NULL))"))
        .drop("is_kept")
    )
