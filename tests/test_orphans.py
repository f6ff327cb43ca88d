from tests.support import to_multiset, configured, product, write_tables
from tests.test_plans import get_physical_plan, get_shuffle_keys
from tillhouse.layers import open_silver
from tillhouse.quality.audits import SILVER_CONTRACTS
from tillhouse.quality.diagnostics import orphan_keys


def test_deduplicates_only_orphaned_placements_when_products_exceed_broadcast_threshold(
    spark, tmp_path
):
    placements = [
        (product_id, store, 1, code, "A")
        for product_id in (1, 2)
        for store in (7, 8)
        for code in "12"
    ]
    data_dir = write_tables(
        tmp_path, causal_data=placements, product=[product(1, "TEA")] * 2
    )
    contracts = [
        contract for contract in SILVER_CONTRACTS if contract.table == "causal_data"
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        orphans_df = orphan_keys(open_silver(spark, data_dir), contracts)
        post_join_plan, _, _ = get_physical_plan(orphans_df).partition("Join")
        assert to_multiset(orphans_df) == to_multiset(
            [("causal_data", "product_id", "2", 2)]
        )
    assert "product_id, store_id, week_no" in get_shuffle_keys(post_join_plan)
