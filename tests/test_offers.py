from tests.support import to_multiset, product, make_transaction, write_tables
from tillhouse.models.queries import recommend_products


def test_excludes_purchased_products_without_anti_join(spark, tmp_path, capsys):
    transactions = [
        make_transaction(1, 1, 100),
        make_transaction(2, 1, 100),
        make_transaction(2, 1, 101),
        make_transaction(1, 700, 101),
    ]
    products = [product(100, "TEA"), product(101, "TEA")]
    data_dir = write_tables(tmp_path, transaction_data=transactions, product=products)
    recommendations_df = recommend_products(spark, data_dir)
    recommendations_df.explain()
    assert "LeftAnti" not in capsys.readouterr().out
    assert to_multiset(recommendations_df) == to_multiset([(1, 1, 101, 1)])
