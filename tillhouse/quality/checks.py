"""Data-quality check definitions, and a runner that evaluates them into a report.

Checks reference tables by name and hold no data, so the same list can run against stored tables,
views and test DataFrames::

    run_checks(spark, {"sales": sales, "product": products}, [
        check_not_null("sales", ["day"]),
        check_foreign_key("sales", ["product_id"], "product"),
    ])
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from tillhouse.quality.measures import (
    KeyCount,
    Measure,
    Number,
    OrphanCount,
    ColumnAggregate,
    row_count,
    count_rows_where,
    compute_measures,
)
from tillhouse.runtime import timed
from tillhouse.sources.tables import create_report_df

log = logging.getLogger(__name__)

PASS, FAIL, NOTE = "PASS", "FAIL", "NOTE"
REPORT_SCHEMA = (
    "table_name string, rule string, columns string, observed decimal(38,2), "
    "expected decimal(38,2), row_count bigint, status string"
)


class CheckResult(NamedTuple):
    observed: Number
    expected: Number | None
    passed: bool


@dataclass(frozen=True)
class Check:
    """A single data-quality rule on one table.

    Attributes:
        assess: Takes the values of ``measures``, in order, and returns a ``CheckResult``.
        severity: The status reported when the check does not pass.
    """

    table: str
    rule: str
    columns: Sequence[str]
    measures: Sequence[Measure]
    assess: Callable[..., CheckResult]
    severity: str = FAIL


def _expect_equal(observed: Number, expected: Number | None = 0) -> CheckResult:
    return CheckResult(observed, expected, observed == expected)


def _expect_at_most(observed: Number, bound: Number) -> CheckResult:
    return CheckResult(observed, bound, observed <= bound)


def _check_no_violations(
    table: str, rule: str, columns: Sequence[str], violation_predicate: str
) -> Check:
    condition = " OR ".join(f"`{column}` {violation_predicate}" for column in columns)
    return Check(
        table, rule, columns, [count_rows_where(table, condition)], _expect_equal
    )


def check_not_null(table: str, columns: Sequence[str], rule: str = "not_null") -> Check:
    """Count rows with a null in any of the columns."""
    return _check_no_violations(table, rule, columns, "IS NULL")


def check_null_rate(table: str, column: str) -> Check:
    """Count nulls in one column. Use ``with_rate`` to convert the count to a null rate."""
    return check_not_null(table, [column], f"null_{column}")


def check_lookup_resolved(table: str, columns: Sequence[str]) -> Check:
    """Count rows unmatched by a left join, identified by nulls in the lookup columns."""
    return check_not_null(table, columns, "lookup")


def check_minimum(
    table: str, columns: Sequence[str], minimum: Number, rule: str
) -> Check:
    """Count rows with a value below ``minimum`` in any of the columns. Nulls pass."""
    return _check_no_violations(table, rule, columns, f"< {minimum}")


def check_unique(table: str, key: Sequence[str]) -> Check:
    """Count key values that occur more than once. Null keys are treated as equal."""
    return Check(
        table, "unique", key, [KeyCount(table, tuple(key), min_rows=2)], _expect_equal
    )


def check_join_safe(table: str, key: Sequence[str]) -> Check:
    """Report duplicate keys that would cause join fan-out, as a ``NOTE`` rather than a failure."""
    return replace(check_unique(table, key), rule="join_safe", severity=NOTE)


def check_foreign_key(
    table: str,
    columns: Sequence[str],
    parent: str,
    parent_columns: Sequence[str] | None = None,
) -> Check:
    """Count orphan rows, ignoring null keys. ``parent_columns`` defaults to ``columns``."""
    orphan_count = OrphanCount(
        table, tuple(columns), parent, tuple(parent_columns or columns)
    )
    return Check(
        table, "_".join(["fk", *columns]), columns, [orphan_count], _expect_equal
    )


def check_flag_consistency(
    table: str, flag_column: str, condition: str, rule: str
) -> Check:
    """Count rows where a 0/1 flag does not match a SQL condition. Nulls pass."""
    mismatch_count = count_rows_where(table, f"({condition}) != (`{flag_column}` = 1)")
    return Check(table, rule, [flag_column], [mismatch_count], _expect_equal)


def check_expected_count(
    table: str, condition: str, expected: int | None, rule: str
) -> Check:
    """Check that ``expected`` rows match a SQL condition. If None, report the count as a note."""
    severity = NOTE if expected is None else FAIL
    match_count = count_rows_where(table, condition)
    return Check(
        table,
        rule,
        [],
        [match_count],
        lambda observed: _expect_equal(observed, expected),
        severity,
    )


def reconcile_row_count(table: str, source: str) -> Check:
    """Check that the table and its source have the same row count."""
    return Check(
        table, "row_count", [], [row_count(table), row_count(source)], _expect_equal
    )


def reconcile_sum(table: str, source: str, column: str, rule: str) -> Check:
    """Check that a column has the same sum in the table and its source."""
    totals = [ColumnAggregate(name, f"`{column}`") for name in (table, source)]
    return Check(table, rule, [column], totals, _expect_equal)


def reconcile_distinct(table: str, key: Sequence[str], source: str, rule: str) -> Check:
    """Check that a table that fans out its source has one distinct key per source row."""
    distinct_count = KeyCount(table, tuple(key), min_rows=1)
    return Check(table, rule, key, [distinct_count, row_count(source)], _expect_equal)


def check_cardinality_bound(
    table: str, source: str, key: Sequence[str], rule: str
) -> Check:
    """Check that the row count is at most the source's distinct key count, including null keys."""
    distinct_count = KeyCount(source, tuple(key), min_rows=1)
    return Check(table, rule, key, [row_count(table), distinct_count], _expect_at_most)


def check_range_coverage(
    table: str, column: str, referencing_columns: Mapping[str, str]
) -> Check:
    """Check that the column's maximum is at least that of each referencing table's column."""
    table_columns = [(table, column), *referencing_columns.items()]
    maxima = [
        ColumnAggregate(table_name, f"`{column_name}`", "max")
        for table_name, column_name in table_columns
    ]
    return Check(
        table,
        "coverage",
        [column],
        maxima,
        lambda bound, *ref_maxima: _expect_at_most(max(ref_maxima), bound),
    )


def check_sequence(table: str, column: str) -> Check:
    """Check that an integer column has no gaps, and no duplicates or nulls that could mask one."""

    def evaluate(
        total_rows: int,
        null_count: int,
        duplicate_count: int,
        min_value: int,
        max_value: int,
    ) -> CheckResult:
        expected_rows = max_value - min_value + 1 if total_rows > null_count else 0
        return CheckResult(
            total_rows,
            expected_rows,
            total_rows == expected_rows and not null_count and not duplicate_count,
        )

    measures = [
        row_count(table),
        count_rows_where(table, f"`{column}` IS NULL"),
        KeyCount(table, (column,), min_rows=2),
        ColumnAggregate(table, f"`{column}`", "min"),
        ColumnAggregate(table, f"`{column}`", "max"),
    ]
    return Check(table, "sequence", [column], measures, evaluate)


@dataclass(frozen=True)
class TableContract:
    """A table's constraints: non-null columns, a unique key and foreign keys to parent tables."""

    table: str
    required: Sequence[str]
    key: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    def null_checks(self) -> list[Check]:
        return [check_null_rate(self.table, column) for column in self.required]

    def key_checks(self) -> list[Check]:
        """Return a uniqueness check, if a key is declared, and one check per foreign key."""
        checks = [check_unique(self.table, self.key)] if self.key else []
        for column, parent in self.parents.items():
            checks.append(check_foreign_key(self.table, [column], parent))
        return checks


def check_contracts(contracts: Iterable[TableContract]) -> list[Check]:
    """Expand contracts into one check per required column, unique key and foreign key."""
    return [
        check
        for contract in contracts
        for check in contract.null_checks() + contract.key_checks()
    ]


def _round_to_two_places(value: Number | None) -> Decimal | None:
    return None if value is None else Decimal(f"{Decimal(value):.2f}")


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    title: str = "audit",
    rescannable_tables: Collection[str] = (),
) -> DataFrame:
    """Run all checks, continuing past failures, and return a report with one row per check.

    Logs each result, the overall verdict and the duration. The tables are not modified.
    List stored tables in ``rescannable_tables`` to check their keys without shuffling their rows.
    """
    required_measures = [
        measure
        for check in checks
        for measure in (*check.measures, row_count(check.table))
    ]
    with timed(title):
        measure_values = compute_measures(
            spark, tables, required_measures, rescannable_tables
        )

    report_rows = []
    for check in checks:
        result = check.assess(*(measure_values[measure] for measure in check.measures))
        status = PASS if result.passed else check.severity
        log.info(
            "%s %s %s: observed %s", status, check.table, check.rule, result.observed
        )
        report_rows.append(
            {
                "table_name": check.table,
                "rule": check.rule,
                "columns": ", ".join(check.columns),
                "observed": _round_to_two_places(result.observed),
                "expected": _round_to_two_places(result.expected),
                "row_count": measure_values[row_count(check.table)],
                "status": status,
            }
        )
    failed_count = sum(row["status"] == FAIL for row in report_rows)
    verdict = FAIL if failed_count else PASS
    log.info(
        "%s: %d checks run, %d failed, verdict %s",
        title,
        len(report_rows),
        failed_count,
        verdict,
    )
    return create_report_df(spark, report_rows, REPORT_SCHEMA)


def with_rate(report: DataFrame) -> DataFrame:
    """Add a ``rate`` column: ``observed`` divided by ``row_count``, or 0 for an empty table."""
    rate = try_divide(col("observed").cast("double"), col("row_count"))
    return report.withColumn("rate", coalesce(rate, lit(0.0)))


def quality_summary(report: DataFrame) -> DataFrame:
    """Count checks run, failed and noted, and add the verdict. A ``NOTE`` never fails an audit."""
    failed_count = count_if(col("status") == FAIL)
    return report.agg(
        count("*").alias("checks_run"),
        failed_count.alias("checks_failed"),
        count_if(col("status") == NOTE).alias("checks_noted"),
        when(failed_count == 0, PASS).otherwise(FAIL).alias("verdict"),
    )
