"""Schema enforcement for table writes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.codegen import filter_without_pushdown
from tillhouse.functions.parsing import parse_column
from tillhouse.schemas import LOAD_TIME_COLUMN, PLACEMENT_FLAGS, TEXT, TIMESTAMP

_INVALID_COLUMNS_MASK = "misfit_columns"


class SchemaMismatchError(ValueError):
    """Raised when a write violates the table schema, with the offending columns in ``columns``.

    The table is left unchanged.
    """

    def __init__(
        self, table: str, columns: Sequence[str], row_count: int, invalid_row_count: int
    ):
        super().__init__(
            f"{table} refuses {row_count} rows, {invalid_row_count} of them with unfit values, "
            f"because of: {', '.join(columns)}"
        )
        self.table = table
        self.columns = list(columns)
        self.rows_offered = row_count
        self.misfit_rows = invalid_row_count


def _default_value(column: str) -> Column:
    if column == LOAD_TIME_COLUMN:
        return current_timestamp()
    return lit(0 if column in PLACEMENT_FLAGS else None)


def _cast_from_text(column: str, data_type: str) -> Column:
    if data_type in (TEXT, TIMESTAMP):
        return col(column).try_cast(data_type)
    return parse_column(column, data_type)


def _validation_metrics(invalid_mask: Column) -> list[Column]:
    return [
        count("*").alias("row_count"),
        count(when(invalid_mask > 0, 1)).alias("misfit_rows"),
        bit_or(invalid_mask).alias(_INVALID_COLUMNS_MASK),
    ]


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its ordered column names and types.

    Columns are resolved by name, case-insensitively. Values of a different type are cast to string
    and parsed using the cleansing rules, except that string columns are not trimmed. Failed
    conversions and null placement flags are invalid. Missing columns default to the current
    timestamp for the load time, 0 for placement flags and null otherwise.
    """

    table: str
    types: Mapping[str, str]

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and add the invalid-column bitmask used by ``figures``.

        Raises ``SchemaMismatchError`` if ``df`` has undeclared columns.
        """
        input_types = {column.lower(): data_type for column, data_type in df.dtypes}
        mismatched_cols = self._foreign_columns(df)
        select_exprs, invalid_mask = [], lit(0)
        for bit, (column, data_type) in enumerate(self.types.items()):
            value = (
                col(column)
                if column in input_types
                else _default_value(column).cast(data_type)
            )
            if column in mismatched_cols:
                value = _cast_from_text(column, data_type)
            if column in PLACEMENT_FLAGS:
                invalid_mask += value.isNull().cast("bigint") * 2**bit
            elif column in mismatched_cols:
                invalid_mask += (value.isNull() & isnotnull(column)).cast(
                    "bigint"
                ) * 2**bit
            select_exprs.append(value.alias(column))
        stringified_df = df.withColumns(
            {column: col(column).cast(TEXT) for column in mismatched_cols}
        )
        conformed_df = stringified_df.select(
            *select_exprs, invalid_mask.alias(_INVALID_COLUMNS_MASK)
        )
        if extra_cols := [column for column in input_types if column not in self.types]:
            self.accept(conformed_df.agg(*self.figures()).first().asDict(), extra_cols)
        return conformed_df

    def fitting_rows(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` and drop rows with invalid values instead of failing the write."""
        return filter_without_pushdown(
            self.conform(df), col(_INVALID_COLUMNS_MASK) == 0
        ).drop(_INVALID_COLUMNS_MASK)

    def figures(self) -> list[Column]:
        """Return aggregate expressions over conformed rows for the metrics ``accept`` checks."""
        return _validation_metrics(col(_INVALID_COLUMNS_MASK))

    def observed(
        self, df: DataFrame, observation: Observation, *extra_metrics: Column
    ) -> DataFrame:
        """Return only the declared columns, observing validation metrics and ``extra_metrics``.

        Dropping a column after ``observe`` copies every row again. When no casts are needed, only
        null flags can be invalid, and those can be detected without the extra bitmask column.
        """
        conformed_df = self.conform(df)
        if self._foreign_columns(df):
            return conformed_df.observe(
                observation, *self.figures(), *extra_metrics
            ).select(*self.types)
        null_flag_bits = (
            isnull(column).cast("bigint") * 2**bit
            for bit, column in enumerate(self.types)
            if column in PLACEMENT_FLAGS
        )
        metrics = _validation_metrics(sum(null_flag_bits, lit(0)))
        return conformed_df.select(*self.types).observe(
            observation, *metrics, *extra_metrics
        )

    def accept(
        self, metrics: Mapping[str, int], extra_cols: Sequence[str] = ()
    ) -> dict[str, int]:
        """Raise ``SchemaMismatchError`` if validation failed, else return the remaining metrics."""
        remaining_metrics = dict(metrics)
        invalid_row_count = remaining_metrics.pop("misfit_rows")
        invalid_mask = remaining_metrics.pop(_INVALID_COLUMNS_MASK) or 0
        invalid_cols = [
            column for bit, column in enumerate(self.types) if invalid_mask >> bit & 1
        ]
        if invalid_cols or extra_cols:
            raise SchemaMismatchError(
                self.table,
                [*invalid_cols, *extra_cols],
                remaining_metrics["row_count"],
                invalid_row_count,
            )
        return remaining_metrics

    def _foreign_columns(self, df: DataFrame) -> list[str]:
        input_types = {column.lower(): data_type for column, data_type in df.dtypes}
        return [
            name
            for name, dtype in self.types.items()
            if input_types.get(name, dtype) != dtype
        ]
