import pytest

from tests.support import product, make_transaction, write_tables
from tillhouse.layers import open_silver
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.sources import sizing
from tillhouse.sources.tables import read_raw

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def session(spark, monkeypatch):
    """Return an isolated session with the large-table threshold lowered to a few kilobytes."""
    monkeypatch.setattr(sizing, "_LARGE_TABLE_BYTES", 8_000)
    monkeypatch.setattr(sizing, "_TABLE_BYTES_PER_PARTITION", 2_000)
    monkeypatch.setitem(
        sizing._PARTITION_SIZE_LIMITS, ADVISORY_PARTITION_SIZE_KEY, "1k"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def shop(base_dir, num_rows):
    return write_tables(
        base_dir / str(num_rows),
        causal_data=[(product_id, 7, 1, "1", "A") for product_id in range(num_rows)],
        transaction_data=[make_transaction(household) for household in range(num_rows)],
        product=[product(100, "TEA")],
    )


def max_rows_per_task(df):
    partition_ids = df.selectExpr("spark_partition_id() AS task", "*").toPandas()[
        "task"
    ]
    return partition_ids.value_counts().max()


def test_partition_size_stays_bounded_as_placements_grow(session, tmp_path):
    small_max_rows, large_max_rows = (
        max_rows_per_task(
            prepare_for_skew_join(
                open_silver(session, shop(tmp_path, num_rows))["causal_data"]
            )
        )
        for num_rows in (3_000, 12_000)
    )
    assert large_max_rows < 1.5 * small_max_rows


def test_tuning_skips_small_tables_and_preserves_user_settings(session, tmp_path):
    original_conf = session.conf.getAll
    read_raw(session, shop(tmp_path, 10), "causal_data")
    assert session.conf.getAll == original_conf

    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "128m")
    session.conf.set("spark.sql.shuffle.partitions", "500")
    read_raw(session, shop(tmp_path, 3_000), "causal_data")
    assert (
        session.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        sizing.get_initial_partitions(session),
    ) == ("128m", 500)
