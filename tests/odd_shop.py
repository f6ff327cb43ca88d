"""A small retail dataset with skewed keys, duplicates, conflicts, nulls and malformed values.

All rows are synthetic, and the corrupted values are intentional.
"""

import random
from pathlib import Path

from tests.support import product, make_transaction, write_tables
from tillhouse.schemas import PRODUCT, TRANSACTION_DATA

HOT_HOUSEHOLD, HOT_PRODUCT, HOT_STORE = 9, 100, 7
CATEGORIES = [
    "CAKES",
    "cakes",
    "BEEF",
    "CRÈME",
    None,
    " ",
    "unknown",
    "Coupon/Misc Items",
]
DEPARTMENTS = ["BAKERY", "MEAT", None]
MALFORMED_VALUES = [None, "", " ", "n/a", "7.5", "1e2", "１２", "9" * 25, "3\x00", "$2"]

CAMPAIGNS = [
    ("Themed", 1, 20, 63),
    (" Themed ", "01", " 20", "+63"),
    ("Personal", 2, 50, 70),
    ("Personal", 2, 50, 75),
    (None, 3, 76, 76),
    ("Seasonal", 4, 110, 90),
    ("Seasonal", 5, 100, "open"),
    ("Seasonal", 6, 715, 730),
    ("", 7, -70, 2),
    ("Themed", 8, 120, 129),
    ("Themed", "draft", 1, 9),
]


def generate_dirty_feeds(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate raw rows for the eight feeds and the holdout table, keyed by table name."""
    rng = random.Random(seed)

    def sample_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def add_noise(rows):
        def maybe_corrupt(value):
            sample = rng.random()
            if sample < 0.01:
                return rng.choice(MALFORMED_VALUES)
            return f" {value}  " if sample < 0.03 and value is not None else value

        noisy_rows = [tuple(map(maybe_corrupt, row)) for row in rows]
        return [*noisy_rows, *noisy_rows[::17], (None,) * len(rows[0])]

    households = range(1, 21)
    products = range(100, 118)
    stores = [5, 6, 7, 8]
    days = [*range(1, 130), -65, -1, 0, 366, 367, 719, 720, 726]
    coupon_codes = ["007", "0070", "A1", "B2", "C3", "", None]

    def generate_transaction():
        household = sample_skewed(HOT_HOUSEHOLD, households)
        day = rng.choice(days)
        return make_transaction(
            household,
            day,
            sample_skewed(HOT_PRODUCT, products),
            rng.choice([f"{rng.uniform(-1, 20):.2f}"] * 9 + ["0", "1.005", "2.5E0"]),
            basket_id=sample_skewed(2**40, [2**40 + day // 4]),
            store_id=sample_skewed(HOT_STORE, stores),
            quantity=rng.choice([1, 1, 2, 3, 0, -1]),
            week_no=(day + 8) // 7,
            retail_disc=rng.choice([0, "-0.40"]),
            coupon_disc=rng.choice([0, 0, "-.5"]),
        )

    def generate_placement():
        week = rng.choice([*range(1, 20), 0, 103, 104])
        display = rng.choice(["0", "0", "0", "1", "E", "e", "XX"])
        mailer = rng.choice("000BK")
        return (
            sample_skewed(HOT_PRODUCT, products),
            sample_skewed(HOT_STORE, [*stores, 3]),
            week,
            display,
            mailer,
        )

    catalogue = [
        product(key, CATEGORIES[key % 8], DEPARTMENTS[key % 3]) for key in products[:-2]
    ]
    conflicts = [
        product(100, "BEEF"),
        product(104, "CAKES", size='9" TIN'),
        product(104, "CAKES"),
    ]
    demographics = [
        (
            rng.choice(["25-34", "65+", "UNKNOWN", None, " "]),
            "M",
            "Band 03",
            "Owner",
            "Pair",
            "2",
        )
        + (rng.choice(["0", "1", "3+", "Unknown"]), key)
        for key in [*range(1, 12), 4, 9, 77, None, None]
    ]
    return {
        "campaign_desc": CAMPAIGNS,
        "campaign_table": add_noise(
            [
                (
                    rng.choice(["Themed", "Other"]),
                    sample_skewed(HOT_HOUSEHOLD, [*range(1, 15), 88]),
                    campaign,
                )
                for campaign in [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99] * 7
            ]
        ),
        "causal_data": add_noise([generate_placement() for _ in range(900)]),
        "coupon": add_noise(
            [
                (
                    sample_skewed("007", coupon_codes),
                    rng.choice(products),
                    sample_skewed(1, [2, 6, 99]),
                )
                for _ in range(70)
            ]
        ),
        "coupon_redempt": add_noise(
            [
                (sample_skewed(HOT_HOUSEHOLD, [*households, 66]), rng.choice(days))
                + (
                    sample_skewed("007", [*coupon_codes, "ZZ"]),
                    sample_skewed(1, [2, 6, 99]),
                )
                for _ in range(150)
            ]
        ),
        "hh_demographic": [*demographics, demographics[0]],
        "product": add_noise([*catalogue, *conflicts]),
        "transaction_data": add_noise([generate_transaction() for _ in range(5000)]),
        "campaign_holdout": [
            (key, campaign) for key in [*range(11, 25), None] for campaign in (1, " 02")
        ]
        + [(20, 1), (20, "n/a"), (20, None), (20, 99)],
    }


def csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def generate_dirty_deliveries() -> dict[tuple[str, str], list[str]]:
    """Generate the lines of each delivered CSV file, keyed by feed and file name."""
    late_sales = [
        csv_line(row) for row in generate_dirty_feeds(seed=2)["transaction_data"][:600]
    ]
    header = ",".join(TRANSACTION_DATA.columns)
    product_updates = map(
        product, [101, 200, 101, "x"], ["FISH", None, 'THE "BEST', "CAKES"]
    )
    return {
        ("transaction_data", "sales_1.csv"): [f"\N{BOM}{header.upper()}\r"]
        + [f"{line}\r" for line in late_sales[:200]],
        ("transaction_data", "sales_2.csv"): [
            *late_sales[200:],
            header,
            "",
            "1,2",
            late_sales[0],
            late_sales[1] * 2,
        ],
        ("transaction_data", "sales_3.csv"): [header],
        ("product", "product_1.csv"): [
            ",".join(PRODUCT.columns),
            *map(csv_line, product_updates),
        ],
        ("product", "product_2.csv"): [
            "",
            csv_line(product(104, "TARTS")),
            "101,1,too short",
        ],
        ("Product", "stray.csv"): ["a,b", "1,2"],
    }


def write_dirty_dataset(output_dir: Path) -> str:
    return write_tables(
        output_dir, generate_dirty_deliveries(), **generate_dirty_feeds()
    )
