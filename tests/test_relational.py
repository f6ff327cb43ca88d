"""Test distributed ranking, joins and connected components against reference implementations."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from tests.support import (
    to_multiset,
    configured,
    get_data_dir,
    run_sql_with_definitions,
    create_df,
    write_tables,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    broadcast_if_small,
    prepare_for_skew_join,
    tiled_left_join,
    null_safe_anti_join,
)
from tillhouse.operators.relational import add_deciles, compute_medians
from tillhouse.reports.queries import coupon_families


def generate_skewed_values(count):
    """Generate positive and negative integers with many ties, close values and extreme outliers."""
    rng = random.Random(count)
    scales = [0, 0, 3, 70_000, 10**12]
    return [rng.randint(-scale, scale) for scale in rng.choices(scales, k=count)]


def test_medians_are_exact(spark):
    groups = {
        "one": [5],
        "two": [65_535, 65_536],
        None: generate_skewed_values(300),
        "": generate_skewed_values(41),
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    result = compute_medians(
        create_df(spark, "name string, value bigint", rows), "value", ["name"]
    )
    assert dict(result.collect()) == {
        name: statistics.median(v) for name, v in groups.items()
    }


def test_equal_values_share_a_decile(spark):
    values = generate_skewed_values(257)
    result = add_deciles(
        create_df(spark, "value bigint", [(v,) for v in values]), "value", "decile"
    )
    assert to_multiset(result) == to_multiset(
        (value, 1 + 10 * sum(other < value for other in values) // len(values))
        for value in values
    )


def test_only_small_lookup_gets_broadcast_hint(spark):
    lookup_df = create_df(spark, "key int, label string", [(1, "x" * 1000), (2, None)])
    assert broadcast_if_small(lookup_df, max_bytes=1100).sameSemantics(
        broadcast(lookup_df)
    )
    assert broadcast_if_small(lookup_df, max_bytes=1000).sameSemantics(
        prepare_for_skew_join(lookup_df)
    )


def test_anti_join_treats_null_keys_as_equal(spark):
    left_df = create_df(spark, "a int, b string", [(1, None), (1, "x"), (None, None)])
    right_df = create_df(spark, "a int, b string", [(1, None), (2, "x")])
    assert to_multiset(
        null_safe_anti_join(left_df, right_df, ["a", "b"])
    ) == to_multiset([(1, "x"), (None, None)])


def test_tiled_join_matches_left_join_and_distributes_hot_key(spark):
    row_counts = {
        "hot": (60, 50),
        "wide": (1, 30),
        "busy": (30, 1),
        "lone": (20, 0),
        None: (9, 9),
    }
    left_rows = [
        (key, n) for key, (count, _) in row_counts.items() for n in range(count)
    ]
    right_rows = [
        (key, n) for key, (_, count) in row_counts.items() for n in range(count)
    ]
    left_df = create_df(spark, "key string, a int", [*left_rows, *[("copies", 1)] * 12])
    right_df = create_df(
        spark, "key string, b int", [*right_rows, *[("copies", None)] * 12]
    )

    joined_df = tiled_left_join(left_df, right_df, ["key"], tile_rows=4)

    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))
    rows_per_partition = to_multiset(joined_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def test_connected_components_span_multiple_chunks_and_iterations(spark):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1200)]
    sparse = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = rng.sample([*chain, *star, *sparse, (5000, 5000)], k=750)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result = connected_components(
            create_df(spark, "a int, b int", edges), batches_per_chunk=1
        )

    nodes_by_component = defaultdict(list)
    for node, component in result.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


@pytest.mark.parametrize("tables", ["odd_shop", "sf0.01", "empty"])
def test_coupon_families_match_reference_implementation(
    spark, odd_shop, tmp_path, tables
):
    data_dirs = {"odd_shop": odd_shop, "empty": write_tables(tmp_path)}
    data_dir = data_dirs.get(tables) or get_data_dir(tables)
    sql = "SELECT coupon_upc, product_id FROM clean_coupon WHERE coupon_upc <> ''"
    expected = []
    for component in reference_connected_components(
        list(run_sql_with_definitions(data_dir, sql).itertuples(index=False))
    ):
        upcs = [node for node in component if isinstance(node, str)]
        expected += [
            (upc, min(upcs), len(upcs), len(component) - len(upcs)) for upc in upcs
        ]
    assert to_multiset(coupon_families(spark, data_dir)) == to_multiset(expected)
