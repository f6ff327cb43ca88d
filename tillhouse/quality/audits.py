"""Data contracts for the silver and gold layers, and the audits that validate them."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.labels import NO_PLACEMENT
from tillhouse.layers import Layer, Silver
from tillhouse.operators.catalogue import inner_join_product_labels
from tillhouse.operators.cleanse import PLACEMENT_KEY
from tillhouse.operators.lift import MIN_DAYS, PAIR_KEY
from tillhouse.quality.checks import (
    Check,
    TableContract,
    check_cardinality_bound,
    check_contracts,
    check_expected_count,
    check_flag_consistency,
    check_join_safe,
    check_lookup_resolved,
    check_minimum,
    check_not_null,
    check_range_coverage,
    check_sequence,
    check_unique,
    reconcile_distinct,
    reconcile_row_count,
    reconcile_sum,
    run_checks,
)

# The parent table referenced by each foreign key column.
_SILVER_PARENTS = {
    "campaign": "campaign_desc",
    "coupon_upc": "coupon",
    "household_key": "hh_demographic",
    "product_id": "product",
}
_GOLD_PARENTS = {
    "campaign_id": "dim_campaign",
    "day_number": "dim_date",
    "household_key": "dim_household",
    "product_id": "dim_product",
    "store_id": "dim_store",
}

_SALES_KEY = ("household_key", "basket_id", "product_id", "day")
_SALES_DIMENSIONS = ("household_key", "product_id", "store_id", "day_number")
_SALES_MEASURES = ("quantity", "sales_value")
_LIFT_SPEND_COLUMNS = ("baseline_spend", "campaign_spend")
_LIFT_DAY_COLUMNS = ("baseline_days", "campaign_days")
_LIFT_RATE_COLUMNS = (
    "baseline_spend_per_day",
    "campaign_spend_per_day",
    "lift_per_day",
)


def _get_silver_parents(*columns: str) -> dict[str, str]:
    return {column: _SILVER_PARENTS[column] for column in columns}


def _get_gold_parents(*columns: str) -> dict[str, str]:
    return {column: _GOLD_PARENTS[column] for column in columns}


SILVER_CONTRACTS = (
    TableContract(
        "campaign_desc",
        required=("description", "campaign", "start_day", "end_day"),
        key=("campaign",),
    ),
    TableContract(
        "campaign_table",
        required=("household_key", "campaign"),
        key=("household_key", "campaign"),
        parents=_get_silver_parents("household_key", "campaign"),
    ),
    TableContract(
        "causal_data",
        required=PLACEMENT_KEY,
        key=(*PLACEMENT_KEY, "display", "mailer"),
        parents=_get_silver_parents("product_id"),
    ),
    TableContract(
        "coupon",
        required=("coupon_upc", "campaign"),
        key=("coupon_upc", "product_id", "campaign"),
        parents=_get_silver_parents("campaign"),
    ),
    TableContract(
        "coupon_redempt",
        required=("household_key", "coupon_upc", "campaign"),
        key=("household_key", "day", "coupon_upc", "campaign"),
        parents=_get_silver_parents("household_key", "coupon_upc", "campaign"),
    ),
    TableContract(
        "hh_demographic", required=("household_key",), key=("household_key",)
    ),
    TableContract("product", required=("product_id",), key=("product_id",)),
    TableContract(
        "transaction_data",
        required=_SALES_KEY,
        key=_SALES_KEY,
        parents=_get_silver_parents("household_key", "product_id"),
    ),
)

_SALES_FACT_CONTRACT = TableContract(
    "fact_transactions",
    required=(*_SALES_DIMENSIONS, *_SALES_MEASURES),
    parents=_get_gold_parents(*_SALES_DIMENSIONS),
)

GOLD_CONTRACTS = (
    _SALES_FACT_CONTRACT,
    TableContract(
        "fact_store_promotion",
        required=PLACEMENT_KEY,
        key=PLACEMENT_KEY,
        parents=_get_gold_parents("product_id", "store_id"),
    ),
    TableContract(
        "fact_campaign_lift",
        required=(*PAIR_KEY, *_LIFT_SPEND_COLUMNS, *_LIFT_DAY_COLUMNS),
        key=PAIR_KEY,
        parents=_get_gold_parents("household_key"),
    ),
    TableContract(
        "fact_coupon_redemption",
        required=(
            "household_key",
            "day_number",
            "coupon_upc",
            "campaign_id",
            "redemption_event_key",
        ),
        parents=_get_gold_parents("household_key", "day_number", "product_id"),
    ),
    TableContract(
        "dim_date", required=("day_number", "calendar_date"), key=("day_number",)
    ),
    TableContract("dim_household", required=("household_key",), key=("household_key",)),
    TableContract("dim_product", required=("product_id",), key=("product_id",)),
    TableContract(
        "dim_campaign",
        required=("campaign_id", "campaign_type", "start_day", "end_day"),
        key=("campaign_id",),
    ),
    TableContract("dim_store", required=("store_id",), key=("store_id",)),
    TableContract(
        "dim_coupon",
        required=("coupon_upc",),
        key=("coupon_upc", "product_id", "campaign_id"),
        parents=_get_gold_parents("campaign_id"),
    ),
)


def _build_mailer_checks(expected_unknown_mailers: int | None) -> list[Check]:
    flag_column = "is_unknown_mailer_code"
    return [
        check_flag_consistency(
            "causal_data", flag_column, f"mailer = '{NO_PLACEMENT}'", "mailer_flag"
        ),
        check_expected_count(
            "causal_data",
            f"{flag_column} = 1",
            expected_unknown_mailers,
            "mailer_count",
        ),
    ]


def silver_checks(expected_unknown_mailers: int | None = None) -> list[Check]:
    """Return the 28 standard silver checks, with one null check per table."""
    checks = []
    for contract in SILVER_CONTRACTS:
        checks += [
            check_not_null(contract.table, contract.required),
            *contract.key_checks(),
        ]
    checks.append(check_join_safe("causal_data", PLACEMENT_KEY))
    return checks + _build_mailer_checks(expected_unknown_mailers)


def silver_suite_checks(expected_unknown_mailers: int | None = None) -> list[Check]:
    """Return the 39 detailed silver checks, with one null check per required column."""
    return check_contracts(SILVER_CONTRACTS) + _build_mailer_checks(
        expected_unknown_mailers
    )


def _build_fact_grain_checks() -> list[Check]:
    """Build checks that each fact table's rows are consistent with its grain."""
    return [
        reconcile_row_count("fact_transactions", "transaction_data"),
        reconcile_row_count("fact_store_promotion", "causal_data"),
        check_minimum("fact_campaign_lift", _LIFT_DAY_COLUMNS, MIN_DAYS, "min_days"),
        reconcile_distinct(
            "fact_coupon_redemption",
            ["redemption_event_key"],
            "coupon_redempt",
            "events",
        ),
    ]


def gold_checks() -> list[Check]:
    """Return the 27 standard gold checks, including reconciliations against silver."""
    day_columns = {"transaction_data": "day", "campaign_desc": "end_day"}
    return [
        *_build_fact_grain_checks(),
        *_SALES_FACT_CONTRACT.key_checks(),
        reconcile_sum(
            "fact_transactions", "transaction_data", "sales_value", "sales_sum"
        ),
        check_not_null("fact_transactions", _SALES_DIMENSIONS, "null_keys"),
        check_not_null("fact_transactions", _SALES_MEASURES, "null_measures"),
        check_minimum("fact_transactions", _SALES_MEASURES, 0, "negative"),
        check_unique("fact_store_promotion", PLACEMENT_KEY),
        check_lookup_resolved(
            "fact_store_promotion", ["week_start_date", "week_end_date"]
        ),
        check_unique("fact_campaign_lift", PAIR_KEY),
        check_not_null(
            "fact_campaign_lift", [*_LIFT_SPEND_COLUMNS, *_LIFT_RATE_COLUMNS]
        ),
        check_minimum("fact_campaign_lift", _LIFT_SPEND_COLUMNS, 0, "negative"),
        check_cardinality_bound(
            "fact_campaign_lift", "categorised_sales", PAIR_KEY, "pair_bound"
        ),
        check_lookup_resolved("fact_coupon_redemption", ["product_id"]),
        reconcile_row_count("dim_household", "hh_demographic"),
        reconcile_row_count("dim_product", "product"),
        reconcile_row_count("dim_campaign", "campaign_desc"),
        check_unique("dim_campaign", ["campaign_id"]),
        check_not_null("dim_store", ["store_id"]),
        check_lookup_resolved("dim_coupon", ["campaign_type"]),
        check_range_coverage("dim_date", "day_number", day_columns),
        check_sequence("calendar_seed", "day_number"),
    ]


def gold_suite_checks() -> list[Check]:
    """Return the 23 uniqueness, foreign key and grain checks for gold."""
    key_checks = [
        check for contract in GOLD_CONTRACTS for check in contract.key_checks()
    ]
    return _build_fact_grain_checks() + key_checks


def gold_null_checks() -> list[Check]:
    """Return the 30 null checks for gold, one per required column."""
    return [check for contract in GOLD_CONTRACTS for check in contract.null_checks()]


def audit_silver(silver: Silver, checks: Sequence[Check]) -> DataFrame:
    return run_checks(silver.spark, silver, checks, "silver audit", silver.stored)


def audit_gold(
    gold: Layer, silver: Silver, checks: Sequence[Check], title: str = "gold audit"
) -> DataFrame:
    """Run checks that may reference gold relations, silver tables and ``categorised_sales``."""
    helper_tables = Layer(
        gold.spark,
        ["categorised_sales"],
        lambda _: inner_join_product_labels(silver.sales, silver.products, "category"),
    )
    rescannable_tables = list(silver.stored)
    if "causal_data" in rescannable_tables:
        # Cheap to rescan even as a view: it only broadcast-joins the calendar to the placements.
        rescannable_tables.append("fact_store_promotion")
    return run_checks(
        gold.spark,
        ChainMap(gold, silver, helper_tables),
        checks,
        title,
        rescannable_tables,
    )


def silver_quality_report(
    silver: Silver, expected_unknown_mailers: int | None = None
) -> DataFrame:
    """Run the standard silver audit and return its report.

    The count of placements without a mailer is informational unless an expected count is given.
    """
    return audit_silver(silver, silver_checks(expected_unknown_mailers))


def gold_quality_report(gold: Layer, silver: Silver) -> DataFrame:
    """Run the standard gold audit against the silver layer that it was built from."""
    return audit_gold(gold, silver, gold_checks())
