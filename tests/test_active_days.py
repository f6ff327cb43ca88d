from tests.support import to_multiset, product, make_transaction, write_tables
from tests.test_plans import get_physical_plan, get_shuffle_keys
from tillhouse.layers import open_silver
from tillhouse.operators import lift


def test_active_days_are_counted_separately_from_pair_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        campaign_desc=[("Themed", 1, 10, 20)],
        campaign_table=[("Themed", 1, 1)],
        product=[product(100, "TEA"), product(200, "JAM")],
        transaction_data=[
            make_transaction(1, 5),
            make_transaction(1, 6, 200),
            make_transaction(1, 12),
            make_transaction(1, 12),
        ],
    )
    silver = open_silver(spark, data_dir)
    pairs_df = lift.pair_totals(silver.sales, silver.products, silver.windows)
    totals_df = lift.with_active_days(pairs_df, silver.sales, silver.windows)
    shuffle_keys = get_shuffle_keys(get_physical_plan(totals_df))
    assert to_multiset(
        totals_df, "category", "baseline_active_days", "campaign_active_days"
    ) == to_multiset([("TEA", 2, 1), ("JAM", 2, 0)])
    assert "household_key, day" not in shuffle_keys
