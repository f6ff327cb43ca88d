"""Explicit schemas for the eight source feeds. The library never infers a feed's schema."""

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
MONEY = "decimal(10,2)"
TIMESTAMP = "timestamp"


@dataclass(frozen=True)
class Feed:
    """Schema definition for a source feed.

    Attributes:
        name: Name shared by the source file, the bronze table and the silver table.
        types: Column names in file order, mapped to their data types after cleansing.
        required: Integer columns that must have a value, or the row is rejected.
        typed_on_arrival: Columns that are already typed in bronze. All other bronze columns are
            strings.
    """

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...] = ()
    typed_on_arrival: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def raw_types(self) -> dict[str, str]:
        return {
            column: data_type if column in self.typed_on_arrival else TEXT
            for column, data_type in self.types.items()
        }

    @property
    def parsed_columns(self) -> list[str]:
        """Columns that are ingested as strings and parsed to numeric types."""
        return [
            column
            for column in self.types
            if self.types[column] != self.raw_types[column]
        ]

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.raw_types.items()
        )


CAMPAIGN_DESC = Feed(
    "campaign_desc",
    {
        "description": TEXT,
        "campaign": "smallint",
        "start_day": "smallint",
        "end_day": "smallint",
    },
    required=("campaign",),
)

CAMPAIGN_TABLE = Feed(
    "campaign_table",
    {"description": TEXT, "household_key": "bigint", "campaign": "smallint"},
    required=("household_key", "campaign"),
)

CAUSAL_DATA = Feed(
    "causal_data",
    {
        "product_id": "bigint",
        "store_id": "bigint",
        "week_no": "smallint",
        "display": TEXT,
        "mailer": TEXT,
    },
    required=("product_id", "store_id", "week_no"),
)

COUPON = Feed(
    "coupon",
    {"coupon_upc": TEXT, "product_id": "bigint", "campaign": "smallint"},
    required=("product_id", "campaign"),
)

COUPON_REDEMPT = Feed(
    "coupon_redempt",
    {
        "household_key": "bigint",
        "day": "smallint",
        "coupon_upc": TEXT,
        "campaign": "smallint",
    },
    required=("household_key", "day", "campaign"),
)

HH_DEMOGRAPHIC = Feed(
    "hh_demographic",
    {
        "age_group": TEXT,
        "marital_status_group": TEXT,
        "income_level": TEXT,
        "homeownership_status": TEXT,
        "household_composition": TEXT,
        "household_size": TEXT,
        "kid_category": TEXT,
        "household_key": "bigint",
    },
    typed_on_arrival=("household_key",),
)

PRODUCT = Feed(
    "product",
    {
        "product_id": "bigint",
        "manufacturer": "int",
        "department": TEXT,
        "brand": TEXT,
        "commodity_desc": TEXT,
        "sub_commodity_desc": TEXT,
        "curr_size_of_product": TEXT,
    },
    required=("product_id", "manufacturer"),
)

TRANSACTION_DATA = Feed(
    "transaction_data",
    {
        "household_key": "bigint",
        "basket_id": "bigint",
        "day": "smallint",
        "product_id": "bigint",
        "quantity": "int",
        "sales_value": MONEY,
        "store_id": "bigint",
        "retail_disc": MONEY,
        "trans_time": "smallint",
        "week_no": "smallint",
        "coupon_disc": MONEY,
        "coupon_match_disc": MONEY,
    },
    required=("household_key", "basket_id", "product_id", "store_id"),
)

# Listed in load order.
FEEDS = {
    feed.name: feed
    for feed in (
        CAMPAIGN_DESC,
        CAMPAIGN_TABLE,
        CAUSAL_DATA,
        COUPON,
        COUPON_REDEMPT,
        HH_DEMOGRAPHIC,
        PRODUCT,
        TRANSACTION_DATA,
    )
}

# Late-arriving CSV files delivered after the main load, stored as one row per line.
FEED_LINES = "feed_lines"
FEED_LINES_SCHEMA = "file_name string, line_no bigint, feed string, line_text string"

# Randomized holdout: households selected for a campaign but not mailed. Not part of any layer.
HOLDOUT = "campaign_holdout"
HOLDOUT_SCHEMA = "household_key bigint, campaign string"

# Load timestamp of a silver row.
LOAD_TIME_COLUMN = "dwh_create_date"

# Data quality flags set on placements during cleansing. Always 0 or 1, never null.
PLACEMENT_FLAGS = (
    "is_unknown_mailer_code",
    "is_unknown_display_code",
    "is_ambiguous_promotion",
)


def _build_silver_types(feed: Feed) -> dict[str, str]:
    columns = list(feed.types.items())
    if feed is PRODUCT:
        columns.insert(-1, ("is_unknown_product", "int"))
    if feed is CAUSAL_DATA:
        columns += [(name, "int") for name in PLACEMENT_FLAGS]
    return dict(columns) | {LOAD_TIME_COLUMN: TIMESTAMP}


# Column names and types of each silver table, in storage order.
SILVER_TYPES = {name: _build_silver_types(feed) for name, feed in FEEDS.items()}
