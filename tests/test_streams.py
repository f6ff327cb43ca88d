"""Test that streams match batch results across micro-batch splits, arrival order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TABLES,
    assert_tables_equal,
    configured,
    run_sql,
    count_parquet_rows,
)
from tillhouse.definitions import definition
from tillhouse.schemas import FEED_LINES, LOAD_TIME_COLUMN
from tillhouse.sources import files
from tillhouse.sources.tables import stream_raw
from tillhouse.streaming import queries, silver

SOURCES = {
    "stream_load_transactions": FEED_LINES,
    "stream_placement_merge": "causal_data",
    "stream_unknown_households": "transaction_data",
    "stream_redemption_events": "coupon_redempt",
    "stream_campaign_daily_sales": "transaction_data",
    "stream_campaign_lift": "transaction_data",
    "stream_sales_quality": "transaction_data",
}


class StreamSourceSimulator:
    """Copy a dataset and deliver one of its tables as three batches of randomly ordered rows."""

    def __init__(
        self,
        source_dir: str,
        target_dir: Path,
        streamed_table: str,
        first_rows: int = 20,
    ):
        self.data_dir = str(target_dir)
        self._inbox = target_dir / f"{streamed_table}.parquet"
        self._inbox.mkdir(parents=True)
        tables = {
            name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLES
        }
        rows = tables.pop(streamed_table)
        for name, table in tables.items():
            pq.write_table(table, target_dir / f"{name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        first = shuffled_indices[:first_rows]
        rest = shuffled_indices[first_rows:]
        self._pieces = [
            rows.take(indices) for indices in (first, rest[::2], rest[1::2])
        ]

    def deliver(self, batch_index: int) -> None:
        temp_path = self._inbox / "_unfinished"
        pq.write_table(self._pieces[batch_index], temp_path)
        temp_path.rename(self._inbox / f"piece-{batch_index}.parquet")


@pytest.mark.parametrize("name", SOURCES)
def test_restarted_stream_matches_sql_definition(
    spark, odd_shop, tmp_path, monkeypatch, name
):
    source = StreamSourceSimulator(odd_shop, tmp_path / "data", SOURCES[name])
    write_manifest = files.write_json

    def run_stream():
        with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
            return getattr(queries, name)(
                spark, source.data_dir, str(tmp_path / "stream")
            )

    def commit_then_fail(*args):
        write_manifest(*args)
        raise OSError("made-up crash between a table's commit and the stream's")

    source.deliver(0)
    run_stream()
    source.deliver(1)
    if name != "stream_load_transactions":
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "write_json", commit_then_fail)
            run_stream()
    source.deliver(2)

    assert_tables_equal(run_stream().toArrow(), run_sql(odd_shop, definition(name)))


@pytest.mark.parametrize(
    "name",
    ["stream_placement_merge", "stream_campaign_daily_sales", "stream_campaign_lift"],
)
def test_small_micro_batch_writes_only_affected_keys(spark, odd_shop, tmp_path, name):
    source = StreamSourceSimulator(
        odd_shop, tmp_path / "data", SOURCES[name], first_rows=3
    )
    row_counts = []
    for batch_index in (1, 0):
        source.deliver(batch_index)
        getattr(queries, name)(spark, source.data_dir, str(tmp_path / "stream"))
        row_counts.append(count_parquet_rows(tmp_path / "stream"))
    assert row_counts[1] - row_counts[0] <= 9 < row_counts[0]


def test_running_stream_sets_load_time_per_micro_batch(spark, odd_shop, tmp_path):
    source = StreamSourceSimulator(odd_shop, tmp_path / "data", FEED_LINES)
    lines_df = stream_raw(spark, source.data_dir, FEED_LINES)
    stream = silver.load_transactions(lines_df, str(tmp_path / "stream"))
    query = stream.start(every="100 milliseconds")
    try:
        for batch_index in (1, 2):
            source.deliver(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    assert stream.read().select(LOAD_TIME_COLUMN).dropna().distinct().count() == 2
