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
from tillhouse.llm.definitions import CORE_LICENSE_NAMES_SQL
from tillhouse.llm.license_templates import NOTICE, NOTICES, build_standard_templates
from tillhouse.llm.licenses import scan_licenses

TEMPLATE_SCHEMA = "kind string, label string, text string, min_similarity double"
MIT = re.findall(r"\w+", NOTICES["mit"])
# The edited, scrambled and truncated notices are synthetic test data.
TEXTS = {
    "edited": " ".join(
        [generate_text(1, 10), *MIT[:15], "two insertions", *MIT[15:30], *MIT[33:]]
    ),
    "scrambled": " ".join(MIT[32:] + MIT[16:32] + MIT[:16]),
    "opening": " ".join(MIT[:20]),
    "twice": " ".join(2 * MIT),
    "repeats": "CC-BY " * 20_000,
    "near misses": "MIT licenses; mit license, Apache 2 license, MİT license, gnu general public",
    **NOTICES,
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        *enumerate(TEXTS.values(), 100),
        *EDGE_CASE_ROWS,
        *(2 * [(None, "the MIT License")]),
    ]
    result_df = scan_licenses(documents(spark, rows), build_standard_templates(spark))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    return result_df.collect()


@pytest.fixture(scope="module")
def by_name(scanned):
    names_by_id = dict(enumerate(TEXTS, 100))
    return {
        names_by_id[row.doc_id]: row for row in scanned if row.doc_id in names_by_id
    }


def test_matches_notice_with_insertions_and_deletions(by_name):
    similarity = (len(MIT) - 3) / len(MIT)
    assert by_name["edited"].spans == [
        (10, 10 + len(MIT) - 2, NOTICE, "mit", similarity)
    ]
    assert by_name["edited"].score == similarity


def test_edit_length_is_bounded_by_similarity_threshold(spark):
    # These edited notices are synthetic test data.
    cases = [
        (MIT[:24] + 9 * ["x"] + MIT[24:], [(0, 57, 49 / 58)]),
        (MIT[:24] + 21 * ["x"] + MIT[24:], [(0, 69, 49 / 70)]),
        (MIT[:24] + 22 * ["x"] + MIT[24:], []),
        (MIT[:18] + MIT[32:], [(0, 34, 35 / 49)]),
        (MIT[:18] + MIT[33:], []),
        (MIT[:24] + ["x", *MIT[38:45], "x"] + MIT[24:], [(0, 57, 49 / 58)]),
        (MIT[:3] + 15 * ["x"] + MIT + 15 * ["x"] + MIT[-3:], [(18, 66, 1.0)]),
        (MIT + MIT[32:35] + MIT[17:20] + MIT, [(0, 48, 1.0), (55, 103, 1.0)]),
    ]
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(cases)]
    )
    rows = sorted(scan_licenses(docs, build_standard_templates(spark)).collect())
    assert [row.spans for row in rows] == [
        [(first, last, NOTICE, "mit", similarity) for first, last, similarity in spans]
        for _, spans in cases
    ]


@pytest.mark.parametrize("name", ["scrambled", "opening", "near misses"])
def test_word_overlap_alone_does_not_match(by_name, name):
    assert by_name[name][2:] == ([], [], 0.0)


@pytest.mark.parametrize("label", NOTICES)
def test_distinguishes_similar_notices(by_name, label):
    notices = [span for span in by_name[label].spans if span.kind == NOTICE]
    assert [(span.label, span.first_word, span.similarity) for span in notices] == [
        (label, 0, 1.0)
    ]


def test_adjacent_matches_are_not_merged(by_name):
    assert [span.first_word for span in by_name["twice"].spans] == [0, len(MIT)]
    assert [span.first_word for span in by_name["repeats"].spans] == list(
        range(0, 40_000, 2)
    )


def test_returns_one_result_per_edge_case_row(scanned):
    word_pattern = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
    edge_case_results = [row for row in scanned if row.doc_id not in range(100, 200)]
    expected = [
        (doc_id, len(word_pattern.findall(text or "")), 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = [(row.doc_id, row.n_words, len(row.spans)) for row in edge_case_results]
    assert to_multiset(actual) == to_multiset(expected + 2 * [(None, 3, 1)])


def test_handles_custom_edge_case_templates_and_empty_inputs(spark):
    docs = documents(spark, [(1, "Strictly proprietary.")])
    null_text_template = ("name", "x", None, 0.5)
    one_word_template = (None, "own", "Proprietary", None)
    templates_df = create_df(
        spark,
        TEMPLATE_SCHEMA,
        [null_text_template, one_word_template, one_word_template],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert scan_licenses(docs, templates_df).first().spans == [
            (1, 1, None, "own", 1.0)
        ]
    assert scan_licenses(docs, create_df(spark, TEMPLATE_SCHEMA, [])).first() == (
        1,
        2,
        [],
        [],
        0.0,
    )
    assert scan_licenses(documents(spark, []), templates_df).isEmpty()


def test_query_matches_reference_sql_for_core_license_names(spark):
    data_dir = get_data_dir("sf0.01")
    actual = queries.license_findings(spark, data_dir).toArrow()
    assert_tables_equal(
        actual.drop(["labels", "score"]),
        run_corpus_sql(data_dir, CORE_LICENSE_NAMES_SQL),
    )
    assert "cc-by,cc-by-nc" in actual["labels"].to_pylist()
