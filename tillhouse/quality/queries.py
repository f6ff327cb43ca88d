"""Audits and diagnostics over a directory of raw tables, with silver and gold derived on the fly.

The ``check_*`` and ``reconcile_*`` queries each run one type of check from the standard audits,
which is a quick way to verify a fix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.layers import GOLD_RELATIONS, derive_gold, open_bronze, open_silver
from tillhouse.operators.relational import union_with_label
from tillhouse.quality import audits, checks, diagnostics
from tillhouse.quality.checks import Check
from tillhouse.schemas import FEEDS
from tillhouse.sources.scratch import cached

# Cleansing deduplicates the other silver tables by key, so only these can have duplicate keys.
_TABLES_ALLOWING_DUPLICATES = (
    "campaign_desc",
    "campaign_table",
    "hh_demographic",
    "product",
    "transaction_data",
)


def _audit_silver(
    spark: SparkSession, data_dir: str, suite: Sequence[Check]
) -> DataFrame:
    silver = open_silver(spark, data_dir)
    with cached(silver["hh_demographic"]):
        return audits.audit_silver(silver, suite)


def _audit_gold(
    spark: SparkSession,
    data_dir: str,
    suite: Sequence[Check],
    title: str = "gold audit",
) -> DataFrame:
    """Audit gold, staging silver so that large, reused tables are cleansed only once."""
    silver = open_silver(spark, data_dir, staged=True)
    return audits.audit_gold(derive_gold(silver), silver, suite, title)


def _filter_checks_by_rule(suite: Sequence[Check], *rule_prefixes: str) -> list[Check]:
    return [check for check in suite if check.rule.startswith(rule_prefixes)]


def silver_quality_report(
    spark: SparkSession, data_dir: str, expected_unknown_mailers: int | None = None
) -> DataFrame:
    """Run the 28 null, key and flag checks on the silver layer."""
    report = _audit_silver(
        spark, data_dir, audits.silver_checks(expected_unknown_mailers)
    )
    return report.select("table_name", "rule", col("observed").cast("bigint"), "status")


def silver_contract_suite(
    spark: SparkSession, data_dir: str, expected_unknown_mailers: int | None = None
) -> DataFrame:
    """Run the 39 checks derived from the silver contracts, reporting a per-row rate for each."""
    report = _audit_silver(
        spark, data_dir, audits.silver_suite_checks(expected_unknown_mailers)
    )
    return checks.with_rate(report).select(
        "table_name",
        "rule",
        col("observed").cast("bigint"),
        "row_count",
        "rate",
        "status",
    )


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 27 reconciliation, key, lookup and range checks on the star schema."""
    report = _audit_gold(spark, data_dir, audits.gold_checks())
    return report.select("table_name", "rule", "observed", "expected", "status")


def gold_contract_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 23 key and grain checks on the star schema, reporting observed minus expected."""
    report = _audit_gold(spark, data_dir, audits.gold_suite_checks())
    deviation = (col("observed") - col("expected")).cast("bigint")
    return report.select("table_name", "rule", deviation.alias("observed"), "status")


def gold_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each required column in the star schema."""
    return checks.with_rate(
        _audit_gold(spark, data_dir, audits.gold_null_checks())
    ).select(
        "table_name",
        col("columns").alias("column_name"),
        "row_count",
        col("observed").cast("bigint").alias("null_count"),
        col("rate").alias("null_rate"),
        "status",
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the silver and gold audit results. Gold is audited even if silver fails."""
    all_checks = audits.gold_checks() + audits.silver_checks()
    report = _audit_gold(spark, data_dir, all_checks, "silver and gold audits")
    is_gold = col("table_name").isin(list(GOLD_RELATIONS))
    layer_reports = {"silver": report.filter(~is_gold), "gold": report.filter(is_gold)}
    return union_with_label(
        {layer: checks.quality_summary(df) for layer, df in layer_reports.items()},
        "layer",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that violate the silver uniqueness checks."""
    contracts = [
        contract
        for contract in audits.SILVER_CONTRACTS
        if contract.table in _TABLES_ALLOWING_DUPLICATES
    ]
    return diagnostics.duplicate_keys(open_silver(spark, data_dir), contracts)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate the silver foreign key checks."""
    return diagnostics.orphan_keys(
        open_silver(spark, data_dir), audits.SILVER_CONTRACTS
    )


def reconcile_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly row counts and sales totals across bronze, silver and gold."""
    raw_sales = open_bronze(spark, data_dir)["transaction_data"]
    silver = open_silver(spark, data_dir)
    fact_transactions = derive_gold(silver)["fact_transactions"]
    return diagnostics.reconcile_weekly_sales(
        raw_sales, silver.sales, fact_transactions
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable numbers in each raw column, with a sample invalid value."""
    bronze = open_bronze(spark, data_dir)
    feeds = [feed for feed in FEEDS.values() if feed.parsed_columns]
    profiles = {
        feed.name: diagnostics.unreadable_values(bronze[feed.name], feed)
        for feed in feeds
    }
    return union_with_label(profiles, "table_name")


def week_offset_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each calendar week offset matches the point-of-sale week numbers."""
    return diagnostics.week_offset_fit(open_silver(spark, data_dir).sales)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each silver table with a null in a required column."""
    return _audit_silver(
        spark, data_dir, _filter_checks_by_rule(audits.silver_checks(), "not_null")
    )


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each required silver column."""
    null_checks = _filter_checks_by_rule(audits.silver_suite_checks(), "null_")
    return checks.with_rate(_audit_silver(spark, data_dir, null_checks))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys in each silver table."""
    return _audit_silver(
        spark, data_dir, _filter_checks_by_rule(audits.silver_checks(), "unique")
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows for each silver foreign key."""
    return _audit_silver(
        spark, data_dir, _filter_checks_by_rule(audits.silver_checks(), "fk_")
    )


def check_join_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that placements can be joined to sales without fan-out."""
    return _audit_silver(
        spark, data_dir, _filter_checks_by_rule(audits.silver_checks(), "join_safe")
    )


def check_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each placement's mailer flag is consistent with its mailer code."""
    return _audit_silver(
        spark, data_dir, _filter_checks_by_rule(audits.silver_checks(), "mailer_flag")
    )


def check_expected_count(
    spark: SparkSession, data_dir: str, expected_unknown_mailers: int | None = None
) -> DataFrame:
    """Count placements with an unknown mailer and compare with the expected count, if given."""
    count_checks = _filter_checks_by_rule(
        audits.silver_checks(expected_unknown_mailers), "mailer_count"
    )
    return _audit_silver(spark, data_dir, count_checks)


def check_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the null, key and foreign key checks declared in the silver table contracts."""
    return _audit_silver(
        spark, data_dir, checks.check_contracts(audits.SILVER_CONTRACTS)
    )


def check_lookup_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows with an unresolved campaign, coupon or week lookup."""
    return _audit_gold(
        spark, data_dir, _filter_checks_by_rule(audits.gold_checks(), "lookup")
    )


def check_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows with a negative amount or too few days."""
    return _audit_gold(
        spark,
        data_dir,
        _filter_checks_by_rule(audits.gold_checks(), "negative", "min_days"),
    )


def reconcile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of gold relations with their silver sources."""
    return _audit_gold(
        spark, data_dir, _filter_checks_by_rule(audits.gold_checks(), "row_count")
    )


def reconcile_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total sales between gold and silver."""
    return _audit_gold(
        spark, data_dir, _filter_checks_by_rule(audits.gold_checks(), "sales_sum")
    )


def reconcile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the redemption events in gold with the redemptions in silver."""
    return _audit_gold(
        spark, data_dir, _filter_checks_by_rule(audits.gold_checks(), "events")
    )


def check_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the calendar covers the last sale and the last campaign day."""
    return _audit_gold(
        spark, data_dir, _filter_checks_by_rule(audits.gold_checks(), "coverage")
    )


def check_cardinality_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the lift row count is bounded by the household-category pairs in sales."""
    return _audit_gold(
        spark, data_dir, _filter_checks_by_rule(audits.gold_checks(), "pair_bound")
    )


def check_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every day from the first sale to the last has sales. A gap means a missed load."""
    sales_days = open_silver(spark, data_dir).sales.select("day").dropna().distinct()
    gap_check = checks.check_sequence("sales_days", "day")
    return checks.run_checks(spark, {"sales_days": sales_days}, [gap_check])
