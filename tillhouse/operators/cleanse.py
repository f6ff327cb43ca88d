"""Bronze to silver: cast, trim, validate, deduplicate and flag the raw feeds.

Deduplication compares whole rows, never keys. Conflicting versions of a product or household are
all kept, so that the audit can report the conflict instead of the load picking one arbitrarily.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    element_at,
    expr,
    isnull,
    lit,
    nullif,
    trim,
    when,
)

from tillhouse import schemas
from tillhouse.functions.codegen import filter_without_pushdown
from tillhouse.functions.labels import (
    NO_PLACEMENT,
    UNKNOWN,
    UNKNOWN_MARITAL_STATUS,
    flag,
    is_in_ignore_case,
)
from tillhouse.functions.parsing import are_valid_integers, parse_column
from tillhouse.schemas import MONEY, Feed

PLACEMENT_KEY = ("product_id", "store_id", "week_no")
_CODE_COLUMNS = ("display", "mailer")

# The distinct display and mailer codes other than NO_PLACEMENT, sorted ascending per column. They
# are stored as bytes so that codes with invalid UTF-8 round-trip through Python unchanged.
PlacementCodes = Mapping[str, list[bytes]]


def is_usable(feed: Feed) -> Column:
    """Return true if all required columns of a raw row parse as integers, else false or null."""
    return are_valid_integers({column: feed.types[column] for column in feed.required})


def cast_usable_rows(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and trim a feed's usable rows, with the ``keep`` columns first. Duplicates are kept."""

    def cast_column(column: str) -> Column:
        if column in feed.required or column in feed.typed_on_arrival:
            return expr(f"try_cast({column} AS {feed.types[column]}) AS {column}")
        return parse_column(column, feed.types[column]).alias(column)

    return filter_without_pushdown(raw, is_usable(feed)).select(
        *keep, *map(cast_column, feed.columns)
    )


def cast_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast usable catalogue rows and flag those whose category is null, blank or unknown."""
    category = col("commodity_desc")
    is_unknown = flag(category.isNull() | is_in_ignore_case(category, ["", UNKNOWN]))
    *label_cols, size_col = schemas.PRODUCT.columns
    products = cast_usable_rows(raw, schemas.PRODUCT, keep)
    return products.select(
        *keep, *label_cols, is_unknown.alias("is_unknown_product"), size_col
    )


def clean_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean transaction lines, filling null sales values and retail discounts with 0.

    Null coupon discounts stay null. Duplicate lines are kept, since a product can be scanned twice.
    There is no shuffle, and ``raw`` may be a streaming DataFrame.
    """
    zero = lit(0).cast(MONEY)
    return cast_usable_rows(raw, schemas.TRANSACTION_DATA, keep).withColumns(
        {column: coalesce(column, zero) for column in ("sales_value", "retail_disc")}
    )


def collect_placement_codes(
    raw: DataFrame, max_codes: int = 256
) -> PlacementCodes | None:
    """Collect the distinct codes in raw placements, or None if too many for a per-row lookup."""
    unpivoted = (
        raw.select(*_CODE_COLUMNS).distinct().unpivot([], None, "column", "code")
    )
    codes = unpivoted.withColumn("code", trim("code")).filter(
        col("code") != NO_PLACEMENT
    )
    codes = codes.withColumn("code", col("code").cast("binary")).distinct()
    rows = codes.orderBy("code").take(max_codes + 1)
    if len(rows) > max_codes:
        return None
    return {
        name: [code for column, code in rows if column == name]
        for name in _CODE_COLUMNS
    }


def merge_placements(
    placements: DataFrame, codes: PlacementCodes | None = None, **extra_aggs: Column
) -> DataFrame:
    """Merge typed placements into one row per product, store and week.

    Display and mailer each take their maximum code, ignoring ``NO_PLACEMENT``. A row is ambiguous
    when either has more than one such code. This is detected by comparing min and max, because a
    distinct count would shuffle the largest table twice. ``extra_aggs`` adds named aggregates.

    Taking the max of a string column makes Spark sort all rows before and after the shuffle. Pass
    ``codes`` from ``collect_placement_codes`` on the same rows to aggregate integer ranks instead,
    which avoids both sorts.
    """
    no_code = lit(NO_PLACEMENT)
    if codes is None:
        sort_keys = {name: nullif(name, no_code) for name in _CODE_COLUMNS}
        max_aggs = {name: F.max(name) for name in _CODE_COLUMNS}
    else:
        code_arrays = {
            name: lit(codes[name]).cast("array<string>") for name in _CODE_COLUMNS
        }
        sort_keys = {
            name: when(
                col(name) != no_code, array_position(array, col(name)).cast("int")
            )
            for name, array in code_arrays.items()
        }
        max_aggs = {
            name: element_at(array, F.max(name)) for name, array in code_arrays.items()
        }
    merged = (
        placements.withColumns(sort_keys)
        .groupBy(*PLACEMENT_KEY)
        .agg(
            expr("min(display) < max(display) OR min(mailer) < max(mailer)").alias(
                "conflict"
            ),
            *(
                aggregate.alias(name)
                for name, aggregate in (max_aggs | extra_aggs).items()
            ),
        )
    )
    return merged.select(
        *PLACEMENT_KEY,
        coalesce("display", no_code).alias("display"),
        coalesce("mailer", no_code).alias("mailer"),
        flag(isnull("mailer")).alias("is_unknown_mailer_code"),
        flag(isnull("display")).alias("is_unknown_display_code"),
        flag(col("conflict")).alias("is_ambiguous_promotion"),
        *extra_aggs,
    )


def silver_rows(
    raw: DataFrame, feed: Feed, codes: PlacementCodes | None = None
) -> DataFrame:
    """Return a feed's cleansed rows, with ``source_rows`` counting the raw rows merged into each.

    ``codes`` only speeds up the merging of placements; see ``merge_placements``.
    """
    if feed is schemas.TRANSACTION_DATA:
        return clean_transactions(raw).withColumn("source_rows", lit(1))
    typed = (
        cast_products(raw) if feed is schemas.PRODUCT else cast_usable_rows(raw, feed)
    )
    if feed is schemas.CAUSAL_DATA:
        return merge_placements(typed, codes, source_rows=count("*"))
    return typed.groupBy(*typed.columns).agg(count("*").alias("source_rows"))


def clean_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the cleansed rows of any feed."""
    return silver_rows(raw, feed).drop("source_rows")


def clean_campaign_desc(raw: DataFrame) -> DataFrame:
    """Clean campaign definitions, keeping rows with null, reversed or out-of-calendar days."""
    return clean_feed(raw, schemas.CAMPAIGN_DESC)


def clean_campaign_table(raw: DataFrame) -> DataFrame:
    """Clean the mapping of campaigns to targeted households."""
    return clean_feed(raw, schemas.CAMPAIGN_TABLE)


def clean_causal_data(raw: DataFrame) -> DataFrame:
    """Clean in-store display and mailer placements into one row per product, store and week."""
    return clean_feed(raw, schemas.CAUSAL_DATA)


def clean_coupon(raw: DataFrame) -> DataFrame:
    """Clean the coupon-to-product mapping. Codes remain strings to preserve leading zeros."""
    return clean_feed(raw, schemas.COUPON)


def clean_coupon_redempt(raw: DataFrame) -> DataFrame:
    """Clean redemptions. A household's repeat uses of a coupon on one day are deduplicated."""
    return clean_feed(raw, schemas.COUPON_REDEMPT)


def clean_hh_demographic(raw: DataFrame) -> DataFrame:
    """Clean household demographics. No rows are rejected, even those with a null key."""
    return clean_feed(raw, schemas.HH_DEMOGRAPHIC)


def clean_product(raw: DataFrame) -> DataFrame:
    """Clean the product catalogue, flagging unknown products as in ``cast_products``."""
    return clean_feed(raw, schemas.PRODUCT)


def build_placeholder_households(
    demographics: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build a row of unknown attributes for each household in ``sales`` without demographics."""
    *attribute_cols, key = schemas.HH_DEMOGRAPHIC.columns
    defaults = dict.fromkeys(attribute_cols, UNKNOWN) | {
        "marital_status_group": UNKNOWN_MARITAL_STATUS
    }
    missing = sales.select(key).distinct().join(demographics, key, "left_anti")
    return missing.select(
        *(lit(value).alias(column) for column, value in defaults.items()), key
    )


def add_unknown_households(demographics: DataFrame, sales: DataFrame) -> DataFrame:
    """Append placeholder rows to demographics so that every sales line has a matching household."""
    return demographics.unionByName(build_placeholder_households(demographics, sales))
