"""Test placement deduplication using rank-encoded codes. All rows and malformed codes are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from tests.support import to_multiset, build_feed_lines, raw, write_tables
from tillhouse.layers import gold_view_name, open_bronze, open_stored_silver
from tillhouse.operators import cleanse
from tillhouse.plans import loads
from tillhouse.schemas import CAUSAL_DATA, FEEDS
from tillhouse.sources.warehouse import BRONZE, Warehouse

EDGE_CASE_CODES = [
    None,
    "0",
    " 0 ",
    "",
    " ",
    "00",
    "A",
    "A ",
    "a",
    "A\0",
    "\uffff",
    "😀",
    "END" * 9,
]


class PlanCapturingWarehouse(Warehouse):
    """Warehouse that captures the physical plan of the latest placements table refresh."""

    def refresh_table(self, layer, table, df, *metrics, **options):
        if table == CAUSAL_DATA.name:
            self.plan = df._jdf.queryExecution().executedPlan().toString()
        return super().refresh_table(layer, table, df, *metrics, **options)


def merge_with_and_without_codes(placements_df):
    codes = cleanse.collect_placement_codes(placements_df)
    assert codes is not None
    return [
        cleanse.silver_rows(placements_df, CAUSAL_DATA, known_codes)
        for known_codes in (codes, None)
    ]


def test_silver_load_deduplicates_placements_without_sort(spark, tmp_path):
    rows = [(1, 7, 1, "5", "0"), (1, 7, 1, "A", None), (1, 7, 2, "0", " B")]
    warehouse = PlanCapturingWarehouse(spark, str(tmp_path / "stored"), "ranked")
    bronze = open_bronze(spark, write_tables(tmp_path / "raw", causal_data=rows))
    loads.load_silver(warehouse, bronze)

    expected = [(1, 7, 1, "A", "0", 1, 0, 1), (1, 7, 2, "0", "B", 0, 1, 0)]
    assert to_multiset(open_stored_silver(warehouse)["causal_data"]) == to_multiset(
        expected
    )
    assert "Sort" not in warehouse.plan
    assert warehouse.plan.count("Exchange") == 1


def test_appended_codes_propagate_to_gold_views_without_sort(spark, tmp_path):
    warehouse = PlanCapturingWarehouse(spark, str(tmp_path), "reranked")
    for name, feed in FEEDS.items():
        rows = [(1, 7, 1, "5", "B")] if feed is CAUSAL_DATA else []
        warehouse.refresh_table(BRONZE, name, raw(spark, feed, rows))
    loads.load_silver(warehouse)
    loads.publish_gold_views(warehouse, open_stored_silver(warehouse))

    lines = build_feed_lines(
        {("causal_data", "late.csv"): ["header", "1,7,1,Z,A", "1,7,2,1,"]}
    )
    loads.append_delivery(warehouse, spark.createDataFrame(lines), CAUSAL_DATA)
    loads.load_silver(warehouse)

    promotions_df = spark.table(gold_view_name(warehouse, "fact_store_promotion"))
    expected = [(1, "Z", "B"), (2, "1", "0")]
    assert to_multiset(
        promotions_df, "week_no", "display_code", "mailer_code"
    ) == to_multiset(expected)
    assert "Sort" not in warehouse.plan


@pytest.mark.parametrize(
    "codes", [EDGE_CASE_CODES, [None, "0"], []], ids=["odd", "absent", "no rows"]
)
def test_deduplication_by_rank_matches_deduplication_by_string(spark, codes):
    rows = [
        (1, store, week, *pair)
        for store, first in enumerate(codes)
        for week, second in enumerate(codes)
        for pair in ((first, second), (second, second))
    ]
    by_rank_df, by_string_df = merge_with_and_without_codes(
        raw(spark, CAUSAL_DATA, rows)
    )
    assert by_rank_df.dtypes == by_string_df.dtypes
    assert to_multiset(by_rank_df) == to_multiset(by_string_df)


def test_preserves_bytes_of_invalid_utf8_codes(spark):
    placements_df = raw(
        spark, CAUSAL_DATA, [(1, 7, 1, code, "0") for code in ("FE", "FF", "41")]
    )
    placements_df = placements_df.withColumn("display", unhex("display").cast("string"))
    for merged_df in merge_with_and_without_codes(placements_df):
        assert to_multiset(
            merged_df.select(F.hex("display"), "is_ambiguous_promotion")
        ) == to_multiset([("FF", 1)])


def test_deduplicates_placements_when_code_cardinality_exceeds_limit(spark):
    placements_df = raw(
        spark, CAUSAL_DATA, [(1, 7, n // 2, f"{n:03}", "0") for n in range(300)]
    )
    codes = cleanse.collect_placement_codes(placements_df)
    assert codes is None
    merged_df = cleanse.silver_rows(placements_df, CAUSAL_DATA, codes)
    assert to_multiset(merged_df, "week_no", "display") == to_multiset(
        (n // 2, f"{n:03}") for n in range(1, 300, 2)
    )
