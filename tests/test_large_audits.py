import pytest

from tests.support import to_multiset, make_transaction, write_tables
from tillhouse.layers import open_bronze, open_silver, open_stored_silver
from tillhouse.operators import repeats
from tillhouse.plans.loads import refresh_silver_table
from tillhouse.quality import checks, measures
from tillhouse.quality.audits import audit_silver
from tillhouse.sources.warehouse import Warehouse

SALES_TABLE = "transaction_data"


@pytest.fixture
def data_dir(tmp_path):
    transactions = [make_transaction(household) for household in range(200)] + [
        make_transaction(5),
        make_transaction(5),
        make_transaction(6, day=None),
    ]
    return write_tables(tmp_path, transaction_data=transactions)


def assert_groups_only_duplicate_candidates(silver, monkeypatch):
    grouped_row_counts = []
    original_one_pass = measures._one_pass

    def spy_one_pass(tables, table, key, others):
        grouped_row_counts.extend([tables[table].count()] if key else [])
        return original_one_pass(tables, table, key, others)

    monkeypatch.setattr(repeats, "_RANGE_ROWS", 50)
    monkeypatch.setattr(measures, "_one_pass", spy_one_pass)
    quality_checks = [
        checks.check_unique(SALES_TABLE, ["household_key"]),
        checks.check_not_null(SALES_TABLE, ["day"]),
    ]
    actual = to_multiset(
        audit_silver(silver, quality_checks), "rule", "observed", "row_count"
    )
    assert actual == to_multiset([("unique", "2.00", 203), ("not_null", "1.00", 203)])
    assert grouped_row_counts == [5]


def test_uniqueness_check_avoids_full_shuffle_of_stored_table(
    spark, data_dir, monkeypatch
):
    warehouse = Warehouse.scratch(spark)
    refresh_silver_table(warehouse, SALES_TABLE, open_bronze(spark, data_dir))
    assert_groups_only_duplicate_candidates(open_stored_silver(warehouse), monkeypatch)


def test_uniqueness_check_avoids_full_shuffle_of_staged_table(
    spark, data_dir, monkeypatch
):
    assert_groups_only_duplicate_candidates(
        open_silver(spark, data_dir, staged=True), monkeypatch
    )
