import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir, create_df
from tillhouse.llm import queries
from tillhouse.llm.attribution import ATTRIBUTION_RULES, attribute_tokens, concat_fields
from tillhouse.llm.tokenizer import resolve_tokenizer_path

SECTION_COLUMNS = ("section", "start_char", "end_char", "n_tokens", "n_crossing")


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


def assert_counts_match_offsets(rows, texts, rule):
    """Check token counts against character offsets from ``tokenizers`` with the same vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    for doc_id, text in texts.items():
        sections = sorted(row for row in rows if row.doc_id == doc_id)
        section_by_char = [
            row.section_no
            for row in sections
            for _ in range(row.start_char, row.end_char)
        ]
        assert len(section_by_char) == len(text or "")
        token_sections = [
            section_by_char[start:end]
            for start, end in tokenizer.encode(text or "").offsets
        ]
        selectors = {
            "first": min,
            "last": max,
            "largest": lambda section_nos: max(section_nos, key=section_nos.count),
        }
        token_counts = Counter(map(selectors[rule], token_sections))
        crossing_counts = Counter(
            selectors[rule](section_nos)
            for section_nos in token_sections
            if section_nos[0] != section_nos[-1]
        )
        assert [(row.n_tokens, row.n_crossing, row.doc_tokens) for row in sections] == [
            (token_counts[section_no], crossing_counts[section_no], len(token_sections))
            for section_no in range(len(sections))
        ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_crossing_section_boundaries_follow_attribution_rule(spark, ranks, rule):
    texts = {
        doc_id: text
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id in (1, 2, 3, 4, 5, 6, 9)
    }
    short_section_pattern = re.compile(r"(?P<three>\w{3})|(?P<one>[^\w ])")
    counts_df = attribute_tokens(
        documents(spark, texts.items()), ranks, short_section_pattern, rule
    )
    assert_counts_match_offsets(counts_df.collect(), texts, rule)


def test_concatenated_fields_are_encoded_together_and_counted_separately(spark, ranks):
    df = create_df(
        spark, "doc_id int, a string, b string, c string", [(1, "Hello", "world", None)]
    )
    concatenated_df = concat_fields(
        df, {name: col(name) for name in "abc"}, separator=" "
    )
    assert to_multiset(
        attribute_tokens(concatenated_df, ranks, col("sections")), *SECTION_COLUMNS
    ) == to_multiset(
        [("a", 0, 5, 1, 0), (None, 5, 6, 0, 0), ("b", 6, 11, 1, 1)]
        + [(None, 11, 12, 1, 0), ("c", 12, 12, 0, 0)]
    )


def test_handles_overlapping_null_and_out_of_bounds_spans(spark, ranks):
    spans = expr("array(('late', 3, 99), ('early', -4, 5), ('open', 1, NULL), NULL)")
    counts_df = attribute_tokens(documents(spark, [(1, "Hello world")]), ranks, spans)
    assert to_multiset(counts_df, *SECTION_COLUMNS) == to_multiset(
        [("early", 0, 5, 1, 0), ("late", 5, 11, 1, 0)]
    )


def test_counts_edge_case_rows_without_shuffle(spark, ranks):
    rows = [*EDGE_CASE_ROWS, (30, " " * 1_500_000 + "end"), (31, "ab" * 750_000)]
    counts = attribute_tokens(documents(spark, rows), ranks)
    assert "Exchange" not in get_physical_plan(counts)
    counts = counts.collect()
    first_sections = [row for row in counts if row.section_no == 0]
    assert to_multiset((row.doc_id,) for row in first_sections) == to_multiset(
        (doc_id,) for doc_id, _ in rows
    )
    assert sum(row.n_tokens for row in counts) == sum(
        row.doc_tokens for row in first_sections
    )
    assert attribute_tokens(documents(spark, []), ranks).isEmpty()


def test_query_counts_title_and_paragraph_tokens(spark):
    data_dir = get_data_dir("sf0.001")
    rows = queries.section_token_counts(spark, data_dir).collect()
    assert {row.section for row in rows} >= {"title", "paragraph"}
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    assert_counts_match_offsets(rows, texts, "largest")
