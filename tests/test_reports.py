"""Test reports against hand-calculated results for six synthetic order lines.

Customer 2 has two countries and product P2 has two categories, so their lines fan out in the fact table:

    order  product  customer  ordered     amount  units  price  fact rows
    SO1    P1       1         2024-10-30      20      2     10  1
    SO1    P2       1         2024-10-30       7      1      7  2   (raw amount 99)
    SO2    P2       2         2024-10-31      21      3      7  4
    SO3    P1       1         2024-12-29      10      1     10  1
    SO4    P9       9         2024-12-30       5   null      5  1   (unknown product and customer)
    SO5    P1       2         undated          8      1      8  2
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from cupel.quality import queries as quality
from cupel.reports import queries as reports
from tests.support import to_multiset, write_extracts

OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
OCT_30 = date(2024, 10, 30)
OCT_31 = date(2024, 10, 31)
DEC_29 = date(2024, 12, 29)
DEC_30 = date(2024, 12, 30)

EXPECTED = {
    reports.business_kpis: [(149, 19, 83 / 11, 5, 3, 2, 3, 2, OCT_30, DEC_30)],
    reports.customer_report: [
        (1, 1, "Germany", 24, 2, 3, 5, 44, OCT_30, DEC_29, 3, 22.0),
        (2, 2, "France", None, 1, 2, 6, 42, OCT_31, OCT_31, 62, 42.0),
        (3, 2, "United States", None, 1, 2, 6, 42, OCT_31, OCT_31, 62, 42.0),
        (4, 3, None, 25, 0, 0, 0, 0, None, None, None, None),
    ],
    reports.product_report: [
        (1, "P1", "Parts", 2, 1, 3, 30, 18, 10.0, DEC_29),
        (2, "P2", "Parts", 2, 3, 7, 49, 14, 7.0, OCT_31),
        (3, "P2", "Wear", 2, 3, 7, 49, 7, 7.0, OCT_31),
        (4, "P3", "Wear", 0, 0, 0, 0, 0, None, None),
    ],
    reports.category_rollup: [
        (0, None, None, None, 11, 19, 149, None),
        (1, "Parts", None, None, 7, 12, 95, 95 / 149),
        (2, "Parts", "Bells", None, 7, 12, 95, 1.0),
        (3, "Parts", "Bells", "Road", 4, 5, 46, 46 / 95),
        (3, "Parts", "Bells", "Touring", 3, 7, 49, 49 / 95),
        (1, "Wear", None, None, 3, 7, 49, 49 / 149),
        (2, "Wear", "Caps", None, 3, 7, 49, 1.0),
        (3, "Wear", "Caps", "Touring", 3, 7, 49, 1.0),
        (1, None, None, None, 1, 0, 5, 5 / 149),
        (2, None, None, None, 1, 0, 5, 1.0),
        (3, None, None, None, 1, 0, 5, 1.0),
    ],
    reports.cohort_retention: [
        (OCTOBER, 0, 2, 2, 1.0, 48),
        (OCTOBER, 2, 1, 2, 0.5, 10),
        (DECEMBER, 0, 1, 1, 1.0, 5),
    ],
    reports.monthly_sales_trend: [
        (OCTOBER, 2, 2, 2, 6, 48, 48, None),
        (NOVEMBER, 0, 0, 0, 0, 0, 48, None),
        (DECEMBER, 2, 2, 1, 1, 15, 63, None),
    ],
    reports.open_line_backlog: [
        (OCT_30 + timedelta(day_offset), *metrics)
        for day_offset, metrics in enumerate(
            [(1, 7, 0), (2, 28, 0), (1, 7, 1), *[(0, 0, 0)] * 57]
        )
    ]
    + [
        (DEC_29, 1, 10, 0),
        (DEC_30, 2, 15, 0),
        (date(2024, 12, 31), 1, 10, 0),
        (date(2025, 1, 1), 1, 10, 1),
    ],
    reports.shipping_performance: [
        ("Germany", OCTOBER, 2, 1, 0.5, 1.5, 3),
        ("France", OCTOBER, 1, 0, 0.0, 1.0, 1),
        ("United States", OCTOBER, 1, 0, 0.0, 1.0, 1),
        (None, DECEMBER, 1, 1, 1.0, 1.0, 1),
    ],
    quality.layer_reconciliation: [
        (2024, 5, 155, 63, 9, 133, 1, 1),
        (None, 1, 8, 8, 2, 16, 0, 0),
    ],
    quality.delivery_diff: [
        ("erp_loc_a101", "K2", "update", 1, 1),
        ("erp_loc_a101", "K3", "update", 1, 2),
        ("erp_loc_a101", "K4", "delete", 1, 0),
        ("erp_loc_a101", "", "insert", 0, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    product_start = datetime(2020, 1, 1)
    deliveries = {
        OCTOBER: ["header", "K9,US"],
        NOVEMBER: ["header", "K1,US", "K2,US", "K3,DE", "K4,DE"],
        DECEMBER: [
            "K7,header",
            "K3,DE",
            "K2,us",
            "K1,US",
            "K3,DE",
            "K4,damaged,line",
            ",DE",
        ],
    }
    return write_extracts(
        tmp_path_factory.mktemp("by_hand"),
        crm_cust_info=[
            (id_, f"K{id_}", "Ann", "Lee", "M", "F", None) for id_ in (1, 2, 3)
        ],
        erp_cust_az12=[
            ("NASK1", date(2000, 1, 2), "F"),
            ("NASK3", date(2000, 1, 1), "F"),
        ],
        erp_loc_a101=[("K-1", "DE"), ("K-2", "US"), ("K-2", "France")],
        erp_px_cat_g1v2=[
            ("AB_CD", "Parts", "Bells", "No"),
            ("EF_GH", "Wear", "Caps", "No"),
        ],
        crm_prd_info=[
            (1, "AB-CD-P1", "Bell", 4, "R", product_start, None),
            (2, "AB-CD-P2", "Horn", 5, "T", product_start, None),
            (3, "EF-GH-P2", "Horn", 6, "T", product_start, None),
            (4, "EF-GH-P3", "Cap", 1, "S", product_start, None),
        ],
        crm_sales_details=[
            ("SO1", "P1", 1, 20241030, 20241030, 20241031, 20, 2, 10),
            ("SO1", "P2", 1, 20241030, 20241102, 20241031, 99, 1, 7),
            ("SO2", "P2", 2, 20241031, 20241101, 20241101, 21, 3, 7),
            ("SO3", "P1", 1, 20241229, 0, 20241231, 10, 1, 10),
            ("SO4", "P9", 9, 20241230, 20241231, 20241230, 5, None, 5),
            ("SO5", "P1", 2, 0, 0, 0, 8, 1, 8),
        ],
        feed_lines=[
            (f"{delivery_date}.csv", line_number, delivery_date, "erp_loc_a101", line)
            for delivery_date, lines in deliveries.items()
            for line_number, line in enumerate(lines, start=1)
        ],
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_calculated_results(spark, folder, query):
    assert to_multiset(query(spark, folder)) == to_multiset(EXPECTED[query])
