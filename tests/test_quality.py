"""Test each data quality check against valid, invalid and empty tables."""

from decimal import Decimal

import pytest

from tests.support import to_multiset, run_sql_with_definitions, create_df
from tillhouse.quality import audits, checks, queries
from tillhouse.quality.checks import FAIL, NOTE, PASS

SCHEMA = "id int, code string, flag int, amount decimal(10,2)"
VALID_ROWS = [(1, "0", 1, 5), (2, "A", 0, 0), (3, "B", 0, "2.50")]
INVALID_ROWS = [
    *[(1, "0", 0, -1), (1, "0", 0, -1), (1, "A", 1, None)],
    *[(9, "A", 0, "0.01"), (None, None, 1, 2), (None, "A", 0, 2)],
]

# Each case holds a check factory and its observed values for the valid, invalid and empty tables.
CASES = {
    "not_null": (lambda t: checks.check_not_null(t, ["id", "code", "amount"]), 0, 3, 0),
    "null_rate": (lambda t: checks.check_null_rate(t, "id"), 0, 2, 0),
    "lookup": (lambda t: checks.check_lookup_resolved(t, ["code"]), 0, 1, 0),
    "minimum": (
        lambda t: checks.check_minimum(t, ["id", "amount"], 0, "negative"),
        0,
        2,
        0,
    ),
    "unique": (lambda t: checks.check_unique(t, ["id"]), 0, 2, 0),
    "wider_unique": (lambda t: checks.check_unique(t, ["id", "code"]), 0, 1, 0),
    "join_safe": (lambda t: checks.check_join_safe(t, ["code"]), 0, 2, 0),
    "foreign_key": (
        lambda t: checks.check_foreign_key(t, ["id"], "parent", ["key"]),
        0,
        1,
        0,
    ),
    "composite_key": (
        lambda t: checks.check_foreign_key(t, ["id", "code"], "sound"),
        0,
        2,
        0,
    ),
    "outside_keys": (
        lambda t: checks.check_foreign_key(t, ["flag", "id"], "sound"),
        0,
        3,
        0,
    ),
    "other_parent": (
        lambda t: checks.check_foreign_key(t, ["amount"], "sound"),
        0,
        5,
        0,
    ),
    "flag": (
        lambda t: checks.check_flag_consistency(t, "flag", "code = '0'", "flag"),
        0,
        3,
        0,
    ),
    "count": (
        lambda t: checks.check_expected_count(t, "flag = 1", 1, "count"),
        1,
        2,
        0,
    ),
    "row_count": (lambda t: checks.reconcile_row_count(t, "sound"), 3, 6, 0),
    "sum": (
        lambda t: checks.reconcile_sum(t, "sound", "amount", "sum"),
        "7.5",
        "2.01",
        0,
    ),
    "distinct": (
        lambda t: checks.reconcile_distinct(t, ["id", "code"], "sound", "ids"),
        3,
        5,
        0,
    ),
    "bound": (
        lambda t: checks.check_cardinality_bound(t, "parent", ["key"], "bound"),
        3,
        6,
        0,
    ),
    "coverage": (
        lambda t: checks.check_range_coverage("sound", "id", {t: "id"}),
        3,
        9,
        0,
    ),
    "sequence": (lambda t: checks.check_sequence(t, "id"), 3, 6, 0),
}
FAILING_WHEN_EMPTY = {"count", "row_count", "sum", "distinct"}
TABLES = ("sound", "faulty", "empty")


@pytest.fixture(scope="module")
def findings(spark):
    """Run all cases together, which also tests that checks can share a table scan."""
    tables = {
        name: create_df(spark, SCHEMA, rows)
        for name, rows in zip(TABLES, [VALID_ROWS, INVALID_ROWS, []])
    }
    tables["parent"] = create_df(spark, "key int", [(1,), (1,), (2,), (3,), (None,)])
    checks_by_case = {
        (case, table): CASES[case][0](table) for case in CASES for table in TABLES
    }
    return dict(
        zip(
            checks_by_case,
            checks.run_checks(spark, tables, list(checks_by_case.values())).collect(),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_check_reports_observed_value_and_status(findings, case):
    rows = [findings[case, table] for table in TABLES]
    assert [row.observed for row in rows] == [
        Decimal(number) for number in CASES[case][1:]
    ]
    assert [row.status for row in rows] == [
        PASS,
        NOTE if case == "join_safe" else FAIL,
        FAIL if case in FAILING_WHEN_EMPTY else PASS,
    ]


@pytest.mark.parametrize("filler", [2, None])
def test_sequence_check_detects_gap_despite_duplicate_or_null(spark, filler):
    tables = {"days": create_df(spark, "day int", [(1,), (2,), (filler,), (4,)])}
    report = checks.run_checks(spark, tables, [checks.check_sequence("days", "day")])
    assert to_multiset(report, "observed", "expected", "status") == to_multiset(
        [("4.00", "4.00", FAIL)]
    )


def test_note_status_does_not_fail_audit(spark):
    informational_checks = [
        checks.check_join_safe("faulty", ["id"]),
        checks.check_expected_count("faulty", "flag = 1", None, "count"),
    ]
    report = checks.run_checks(
        spark, {"faulty": create_df(spark, SCHEMA, INVALID_ROWS)}, informational_checks
    )
    assert to_multiset(checks.quality_summary(report)) == to_multiset([(2, 0, 2, PASS)])


def test_contract_without_key_has_no_uniqueness_check():
    contract = checks.TableContract("sales", ["day", "id"], parents={"id": "parent"})
    rules = [check.rule for check in checks.check_contracts([contract])]
    assert rules == ["null_day", "null_id", "fk_id"]


@pytest.mark.parametrize(
    ("audit", "size"),
    [
        (audits.silver_checks, 28),
        (audits.silver_suite_checks, 39),
        (audits.gold_checks, 27),
        (audits.gold_suite_checks, 23),
        (audits.gold_null_checks, 30),
    ],
)
def test_check_names_are_unique_within_audit(audit, size):
    assert len({(check.table, check.rule) for check in audit()}) == len(audit()) == size


def test_expected_unknown_mailer_count_is_enforced(spark, odd_shop):
    count = len(
        run_sql_with_definitions(odd_shop, "FROM clean_causal_data WHERE mailer = '0'")
    )
    for expected, status in [(count, PASS), (count + 1, FAIL)]:
        assert (
            queries.check_expected_count(spark, odd_shop, expected).first().status
            == status
        )


@pytest.mark.parametrize(
    ("query", "audit", "rules"),
    [
        (queries.check_not_null, "silver_quality_report", "not_null"),
        (queries.check_null_rate, "silver_contract_suite", "null_.*"),
        (queries.check_unique, "silver_quality_report", "unique"),
        (queries.check_foreign_key, "silver_quality_report", "fk_.*"),
        (queries.check_join_safe, "silver_quality_report", "join_safe"),
        (queries.check_flag_consistency, "silver_quality_report", "mailer_flag"),
        (queries.check_contracts, "silver_contract_suite", "null_.*|unique|fk_.*"),
        (queries.check_lookup_resolved, "gold_quality_report", "lookup"),
        (queries.check_minimum, "gold_quality_report", "negative|min_days"),
        (queries.reconcile_row_count, "gold_quality_report", "row_count"),
        (queries.reconcile_sum, "gold_quality_report", "sales_sum"),
        (queries.reconcile_distinct, "gold_quality_report", "events"),
        (queries.check_range_coverage, "gold_quality_report", "coverage"),
        (queries.check_cardinality_bound, "gold_quality_report", "pair_bound"),
    ],
)
def test_single_check_query_matches_full_audit(spark, odd_shop, query, audit, rules):
    columns = ["table_name", "rule", "observed", "status"]
    expected = run_sql_with_definitions(
        odd_shop, f"FROM {audit} WHERE regexp_full_match(rule, '{rules}')"
    )
    actual = query(spark, odd_shop).select(*columns).collect()
    assert (
        sorted(map(tuple, actual))
        == sorted(expected[columns].itertuples(index=False))
        != []
    )


def test_days_without_sales_fail_sequence_check(spark, odd_shop):
    days = set(
        run_sql_with_definitions(
            odd_shop, "SELECT day FROM clean_transactions"
        ).day.dropna()
    )
    result = queries.check_sequence(spark, odd_shop).first()
    assert (result.observed, result.expected) == (len(days), max(days) - min(days) + 1)
    assert result.status == FAIL
