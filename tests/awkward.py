"""Edge-case rows for every table. All rows, including the malformed CSV lines, are synthetic test data.

Values are sampled from small pools so that nulls, ties, duplicates and skewed keys occur in every combination.
"""

from __future__ import annotations

import random
from datetime import date, datetime

from cupel.schemas import FEEDS

IDS = [None, -1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 2**40]
KEYS = [None, "", " ", "K1", "K1", "K1", "K2", "k2", "K2 ", "K3", "K4"]
NAMES = [
    None,
    "",
    "  ",
    "Ann",
    " Ann ",
    "ann",
    "Anne",
    "Ann\t",
    "\u00a0Ann",
    "Ｚoe",
    "🚲",
    "é",
    "e\u0301",
    "x" * 50,
]
CODES = [
    None,
    "",
    " ",
    "M",
    " m ",
    "F",
    "f ",
    "S",
    "R",
    "t",
    "Male",
    "FEMALE ",
    " Male",
    "Married",
    "N/A",
    "M\t",
]
DATES = [
    *(None, date(1, 1, 1), date(1900, 1, 1), date(1923, 12, 31)),
    *(date(2000, 2, 29), date(2025, 1, 1), date(2025, 1, 2)),
]
TIMESTAMPS = [
    None,
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 8),
    datetime(2021, 3, 28, 2, 30),
    datetime(2024, 3, 1),
]
PRODUCT_KEYS = [
    None,
    "",
    "AB",
    "AB-CD",
    *["AB-CD-P1"] * 3,
    "ZZ-ZZ-P1",
    "AB-CD-P2",
    "ab-cd-p2",
    "🚲🚲-🚲🚲-P3",
]
PRODUCT_NUMBERS = [None, "", "P1", "P1", "P1", "P2", "p2", "P2 ", "P3", "P9"]
ORDERS = [
    None,
    "",
    "SO1",
    "SO1",
    "SO1",
    "so1",
    *(f"SO{number}" for number in range(2, 40)),
]
INT_DATES = [
    *(
        None,
        0,
        -20230101,
        2023011,
        202301011,
        20230230,
        20231301,
        20230100,
        10000101,
        99991231,
        18991231,
    ),
    *(
        20191231,
        20200101,
        20210328,
        20240229,
        20240229,
        20240301,
        20240701,
        20250101,
        20250102,
    ),
]
MEASURES = [None, 0, -7, -1, 1, 1, 2, 3, 10, 10, 10, 30, 100]
COUNTRIES = [
    None,
    "",
    "  ",
    "US",
    " usa ",
    "De",
    "n/a",
    "France",
    " France",
    "US\t",
    "日本",
]

EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "7",
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "7.0",
        "1e3",
        "٧",
        "-",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "0001-01-01",
    ),
    *(
        "2024-01-01 23:59:59",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-01-01 ",
    ),
    *('"a', 'b"', "#", "\\", "\ufeff", "🚲" * 50, "🚲" * 51, "x" * 11, "x" * 6000),
]
VALID_FIELDS = {
    "bigint": "1",
    "int": "20240101",
    "string": "AB-CD-P1",
    "date": "2020-01-01",
    "timestamp_ntz": "2020-01-01",
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_rows(count: int, *pools: list) -> list[tuple]:
        sampled = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return sampled + sampled[: count // 8] + sampled[:1] * (count // 8)

    def generate_customers(count: int, ids: list) -> list[tuple]:
        return generate_rows(count, ids, KEYS, NAMES, NAMES, CODES, CODES, DATES[:3])

    def generate_products(count: int) -> list[tuple]:
        return generate_rows(
            count,
            [None, *range(40)],
            PRODUCT_KEYS,
            NAMES,
            MEASURES,
            CODES,
            TIMESTAMPS,
            TIMESTAMPS,
        )

    def generate_sales(count: int) -> list[tuple]:
        return generate_rows(
            count,
            ORDERS,
            PRODUCT_NUMBERS,
            [*IDS, 8, 99],
            *[INT_DATES] * 3,
            *[MEASURES] * 3,
        )

    boundary_rows = [
        ("SO9", "P1", 2, 20240229, 0, 0, -(2**31), -1, None),
        ("SO9", "P2", 2, 20240229, 0, 0, 1, 2, -(2**31)),
    ]
    return {
        "crm_cust_info": generate_customers(40, IDS),
        "crm_cust_info_next": generate_customers(16, [*IDS, 8, 9]),
        "crm_prd_info": generate_products(48),
        "crm_prd_info_next": generate_products(16),
        "crm_sales_details": generate_sales(600) + boundary_rows,
        "crm_sales_details_next": generate_sales(24),
        "erp_cust_az12": generate_rows(
            24, [*KEYS, "NASK1", "nasK2", "NASNASK3", "NAS", " NASK4"], DATES, CODES
        ),
        "erp_loc_a101": generate_rows(
            16, [*KEYS, "K-1", "-K-2-", "K_3", "K–4"], COUNTRIES
        ),
        "erp_px_cat_g1v2": generate_rows(
            8,
            [None, " ", "AB_CD", "AB_CD ", "AB", "🚲🚲_🚲🚲"],
            NAMES,
            NAMES,
            [None, "Yes"],
        ),
        "feed_lines": _generate_feed_lines(rng),
    }


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    files = {
        (date(2024, 12, 31), "unknown_feed"): ["a,b", "1,2"],
        (date(2024, 9, 30), "erp_loc_a101"): ["", "K1,US", " "],
    }
    for feed in FEEDS:
        valid_row = [VALID_FIELDS[dtype] for dtype in feed.bronze.types.values()]
        commas = "," * len(valid_row)
        lines = [
            ",".join(valid_row),
            ",".join(feed.bronze.columns),
            "",
            " ",
            "\t",
            commas[1:],
            commas,
        ]
        for position in range(len(valid_row)):
            lines += [
                ",".join([*valid_row[:position], field, *valid_row[position + 1 :]])
                for field in EDGE_CASE_FIELDS
            ]
        lines += [
            ",".join(rng.choices(EDGE_CASE_FIELDS, k=len(valid_row))) for _ in range(20)
        ]
        files[date(2024, 12, 31), feed.name] = lines
    return [
        (f"{day}/awkward/{feed}.csv", line_number, day, feed, line)
        for (day, feed), lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
