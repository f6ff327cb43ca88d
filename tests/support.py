"""Helpers that build small tables and compare results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.definitions import prepend_definitions
from tillhouse.schemas import FEED_LINES, FEEDS, HOLDOUT, TEXT, Feed
from tillhouse.sources.tables import create_report_df

TABLES = [*FEEDS, FEED_LINES, HOLDOUT]
_HOLDOUT_LAYOUT = Feed(
    HOLDOUT,
    {"household_key": "bigint", "campaign": TEXT},
    typed_on_arrival=("household_key",),
)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. Decimal values may be given as strings or numbers."""
    fields = [field.split(" ", 1) for field in schema.split(", ")]

    def coerce_value(value, data_type):
        is_decimal = data_type.startswith("decimal") and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = [
        {
            name: coerce_value(value, data_type)
            for (name, data_type), value in zip(fields, row, strict=True)
        }
        for row in rows
    ]
    return create_report_df(spark, records, schema)


def build_raw_table(feed: Feed, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table in the feed's raw schema, casting values in text columns to strings."""
    rows = list(rows)
    columns = {}
    for position, (name, data_type) in enumerate(feed.raw_types.items()):
        values = [row[position] for row in rows]
        if data_type == TEXT:
            columns[name] = pa.array(
                [None if v is None else str(v) for v in values], pa.string()
            )
        else:
            columns[name] = pa.array(values, pa.int64())
    return pa.table(columns)


def raw(spark: SparkSession, feed: Feed, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(build_raw_table(feed, rows))


def build_feed_lines(files: Mapping[tuple[str, str], Sequence[str]]) -> pa.Table:
    """Build the ``feed_lines`` table from files given as ``{(feed, file_name): lines}``."""
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "feed": pa.string(),
            "line_text": pa.string(),
        }
    )
    rows = [
        {"file_name": file_name, "line_no": line_no, "feed": feed, "line_text": text}
        for (feed, file_name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def write_tables(
    output_dir: Path, feed_lines: Mapping | None = None, **rows_by_table: Iterable
) -> str:
    """Write all raw tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, feed in (FEEDS | {HOLDOUT: _HOLDOUT_LAYOUT}).items():
        table = build_raw_table(feed, rows_by_table.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=1000)
    pq.write_table(
        build_feed_lines(feed_lines or {}), output_dir / f"{FEED_LINES}.parquet"
    )
    return str(output_dir)


def make_transaction(
    household=1, day=1, product=100, value="1.00", **overrides
) -> tuple:
    """Build a raw transaction row, using defaults for unspecified columns."""
    record = {
        "household_key": household,
        "basket_id": 1,
        "day": day,
        "product_id": product,
        "quantity": 1,
        "sales_value": value,
        "store_id": 7,
        "retail_disc": 0,
        "trans_time": 930,
        "week_no": 1,
        "coupon_disc": 0,
        "coupon_match_disc": 0,
    }
    return tuple((record | overrides).values())


def product(product_id, category, department="GROCERY", size="1 KG") -> tuple:
    """Build a raw product catalogue row."""
    return (product_id, 1, department, "Own label", category, "PLAIN", size)


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples. Decimals become strings so scale is compared too."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()

    def normalise(value):
        if isinstance(value, Decimal):
            return f"{value:f}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalise, row)) for row in rows)


def count_parquet_rows(directory: Path) -> int:
    """Count rows in all Parquet files under a directory, including files no table references."""
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a directory of raw tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    is_double = {
        field.name: pa.types.is_floating(field.type) for field in expected.schema
    }
    sort_keys = [(name, "ascending") for name in sorted(is_double, key=is_double.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in is_double:
        if actual[name].equals(expected[name]):
            continue
        value_pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for row_index, (actual_value, expected_value) in enumerate(value_pairs):
            if isinstance(expected_value, float):
                expected_value = pytest.approx(expected_value, rel=1e-9, abs=1e-9)
            assert (
                actual_value == expected_value
            ), f"{name} in {expected.slice(row_index, 1).to_pylist()}"


def run_sql_with_definitions(data_dir: str, statement: str) -> pd.DataFrame:
    """Run DuckDB SQL that may reference the library's SQL definitions by name."""
    return run_sql(data_dir, prepend_definitions(statement)).to_pandas()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
