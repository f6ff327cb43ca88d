import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    run_corpus_sql,
)
from tests.support import (
    assert_tables_equal,
    to_multiset,
    configured,
    get_data_dir,
    create_df,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.definitions import BENCHMARK_CONTAMINATION_SQL

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_matches_brute_force_near_overlap_threshold(spark, broadcast_limit):
    rng = random.Random(7)
    items = [
        (i, generate_text(1_000 + i, size))
        for i, size in enumerate([5, 6, 9, 14, 19, 36, 69, 300])
    ]
    rows = []
    for doc_id in range(200):
        words = rng.choice(items)[1].upper().split()
        excerpt = words[: 4 + round((len(words) - 4) * rng.uniform(0.7, 0.9))]
        filler = generate_text(doc_id, 20_000 if doc_id < 3 else rng.choice([0, 100]))
        rows.append((doc_id, f"{filler} {' - '.join(excerpt)}"))
    overlaps = [
        (
            doc_id,
            item_id,
            len(doc_shingles & reference_shingles(item)),
            len(reference_shingles(item)),
        )
        for doc_id, doc_shingles in (
            (doc_id, reference_shingles(text)) for doc_id, text in rows
        )
        for item_id, item in items
    ]
    expected = [(*row, row[2] / row[3]) for row in overlaps if 5 * row[2] >= 4 * row[3]]
    assert 60 < len(expected) < 180 and any(row[-1] == 0.8 for row in expected)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        matches_df = find_contamination(
            documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
        )
        assert to_multiset(matches_df) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    excerpt = " ".join(generate_text(9, 60).split()[5:25])
    items = [
        (1, None),
        (2, "?!"),
        (3, "two, words"),
        (4, "Ka"),
        (None, generate_text(12, 60)),
    ]
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [*items, (5, excerpt), (5, excerpt), (6, excerpt)]
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    rows_with_ka = {
        row for row in EDGE_CASE_ROWS if re.search(r"(?i)\bka\b", row[1] or "")
    }
    assert to_multiset(
        find_contamination(docs, benchmark_df), "doc_id", "item_id", "shared_shingles"
    ) == to_multiset(
        [
            (5, 3, 1),
            (9, 5, 16),
            (9, 6, 16),
            (None, None, 56),
            *((doc_id, 4, 1) for doc_id, _ in rows_with_ka),
        ]
    )
    clean_rows = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (4, 8, 9, 14)]
    clean_rows = [row for row in clean_rows if row not in rows_with_ka]
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        documents(spark, clean_rows)
    )


def test_finds_short_items_inside_longer_documents(spark, tmp_path):
    items = list(enumerate(["a", "b c", "d e f", "g h i j", "k l m n o"]))
    templates = ["{}", "{} x x x x x", "x x x {} x x x", "x x x x x {}", "x {}"]
    contaminated = [
        (item_id, template.format(item))
        for item_id, item in items
        for template in templates
    ]
    clean_rows = [
        (100, "c b x d e x f g h i"),
        (101, "b"),
        (102, "k l m n"),
        (103, None),
    ]
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (_, text) in enumerate(contaminated)] + clean_rows,
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    matches_df = find_contamination(docs, benchmark_df)
    assert to_multiset(matches_df) == to_multiset(
        [
            (doc_id, item_id, 1, 1, 1.0)
            for doc_id, (item_id, _) in enumerate(contaminated)
        ]
    )
    assert to_multiset(
        drop_contaminated(docs, benchmark_df), "doc_id", "text"
    ) == to_multiset(clean_rows)

    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    benchmark_df.toPandas().to_parquet(tmp_path / "benchmark.parquet")
    assert_tables_equal(
        matches_df.toArrow(), run_corpus_sql(str(tmp_path), BENCHMARK_CONTAMINATION_SQL)
    )


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        drop_contaminated(
            documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, rows)
    ).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    expected = run_corpus_sql(data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert expected.num_rows > 0
    assert_tables_equal(
        queries.benchmark_contamination(spark, data_dir).toArrow(), expected
    )
