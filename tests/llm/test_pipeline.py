import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, create_df
from tillhouse.llm.__main__ import main
from tillhouse.sources.scratch import materialize

ITEM = generate_text(500, 30)
ORIGINAL = generate_text(501, 2_000)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100, 160)] + [
    (160, ORIGINAL)
]
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
    for doc_id in range(200, 220)
]
DUPLICATE_DOCS = [(300, ORIGINAL), (301, ORIGINAL + " Lo."), CLEAN_DOCS[0]]
CONTAMINATED_DOCS = [
    (400, f"{generate_text(400, 900)} {ITEM} {generate_text(401, 50)}")
]


def write_corpus(spark, output_dir, rows, labels):
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    benchmark_df = create_df(spark, "item_id bigint, text string", [(1, ITEM)])
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[::2]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[::2]
    ]
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS[:3]
        + EDGE_CASE_ROWS[6:7]
        + EDGE_CASE_ROWS[-2:]
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_removes_only_expected_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    removed_by_stage = [
        LOW_QUALITY_DOCS + EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[-1:],
        DUPLICATE_DOCS,
        CONTAMINATED_DOCS,
    ]
    for (name, stage), removed_rows in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        filtered_df = materialize(stage(spark, docs, corpus), name)
        assert filtered_df.dtypes == docs.dtypes
        assert to_multiset(filtered_df) + to_multiset(
            documents(spark, removed_rows)
        ) == to_multiset(docs)
        docs = filtered_df


def test_packs_documents_that_pass_all_filters(spark, corpus):
    pieces_df = corpus_pipeline.run(spark, corpus)
    expected_ids = [(doc_id,) for doc_id, _ in CLEAN_DOCS] + [(7,), (None,)]
    assert to_multiset(pieces_df.filter("start = 0"), "doc_id") == to_multiset(
        expected_ids
    )


def test_cli_writes_query_output(spark, corpus, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data",
            corpus,
            "--output",
            str(tmp_path / "leaks"),
        ]
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "leaks")), "doc_id", "item_id"
    ) == {(400, 1): 1}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
