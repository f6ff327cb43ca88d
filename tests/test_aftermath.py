import re

from tests.support import to_multiset, product, make_transaction, write_tables
from tillhouse.reports.queries import promotion_post_event_analysis


def test_single_week_promotion_uses_lookup_and_multi_week_uses_aggregate(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path,
        transaction_data=[
            make_transaction(value=f"{week}.00", week_no=week) for week in range(1, 7)
        ],
        causal_data=[(100, 7, week, "1", "0") for week in (1, 3, 4)],
        product=[product(100, "TEA")],
    )
    promotions_df = promotion_post_event_analysis(spark, data_dir)
    promotions_df.explain()
    assert re.search(r"ELSE aggregate\(", capsys.readouterr().out)
    assert to_multiset(
        promotions_df, "first_week", "spend_before", "spend_during", "spend_after"
    ) == to_multiset([(1, None, "1.00", "2.00"), (3, "3.00", "7.00", "11.00")])
