import pytest

from tests.support import to_multiset
from tillhouse.operators import repeats


@pytest.fixture
def table(spark, monkeypatch):
    """Return distinct rows, a heavily duplicated row, duplicate null rows and a hash collision."""
    monkeypatch.setattr(repeats, "_RANGE_ROWS", 500)
    distinct_df = spark.range(3000, numPartitions=2).selectExpr(
        "string(id) AS a", "'x' AS b"
    )
    skewed_df = spark.range(1000, numPartitions=1).selectExpr("'7' AS a", "'x' AS b")
    nulls_df = spark.sql(
        "VALUES (NULL, NULL), (NULL, NULL), ('y', NULL), (NULL, 'y')"
    ).coalesce(1)
    return distinct_df.union(skewed_df).union(nulls_df)


def test_only_rows_sharing_a_hash_are_duplicate_candidates(table):
    expected = {("7", "x"): 1001, (None, None): 2, ("y", None): 1, (None, "y"): 1}
    assert to_multiset(repeats.find_duplicate_candidates(table, ["a", "b"])) == expected


def test_distinct_count_is_exact_despite_hash_bucket_collisions(table, monkeypatch):
    monkeypatch.setattr(repeats, "_MARK_CELLS", 1)
    assert to_multiset(repeats.count_distinct_rows(table)) == to_multiset(
        [(4004, 3003)]
    )
    assert to_multiset(repeats.count_distinct_rows(table.limit(0))) == to_multiset(
        [(0, 0)]
    )
