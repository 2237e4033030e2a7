"""Silver, gold and checks on small hand-built tables with known answers.

All rows here are made up for the test: a customer with superseded records,
a product number filed under two categories, same-day versions, repeated
ERP ids and orphan sales.
"""

from __future__ import annotations

import pytest

from strata import jobs
from support import d, ts, write_raw

CUSTOMERS = [
    (1, "AW1", "Ann", "Old-Prior", "S", "M", d("2020-01-01")),
    (1, "AW1", " Ann ", "Smith  ", "m", " f ", d("2021-01-01")),
    (1, "AW1", "Ann", "Undated", "S", "M", None),
    (None, "AW9", "Nobody", "Null", "M", "M", d("2023-01-01")),
    (2, "AW2", "Bob", "Jones\t", "S", "U", d("2022-05-05")),
    (3, "AW3", "Cy", "Lone", "x", "x", d("2022-06-06")),
]
DEMOGRAPHICS = [
    ("NASAW1", d("1980-01-01"), "F"),
    ("AW2", d("2099-01-01"), "Male"),
    ("nasaw2", d("1970-01-01"), " M"),
]
LOCATIONS = [("AW-1", " us "), ("aw-2", "DE")]
PRODUCTS = [
    (10, "AA-BB-X1", "Bike X", 100, "r", ts("2023-01-01 00:00:00"), None),
    (11, "AA-BB-X1", "Bike X", None, "R ", ts("2024-03-01 00:00:00"), ts("2001-01-01 00:00:00")),
    (12, "CC-DD-X1", "Bike X", 90, "M", ts("2023-06-01 12:30:00"), None),
    (20, "AA-BB-Y2", "Bike Y", -5, "T", ts("2023-01-01 00:00:00"), None),
    (21, "AA-BB-Y2", "Bike Y", 7, None, ts("2023-01-01 00:00:00"), None),
    (30, "ZZ-QX-Z3", "Thing", 1, "q", ts("2022-01-01 00:00:00"), None),
]
CATEGORIES = [("AA_BB", "Bikes", "Road", "Yes"), ("CC_DD", "Parts", None, "No")]
SALES = [
    ("SO1", "X1", 1, 20240310, 20240315, 20240320, 20, 2, 10),
    ("SO2", "NOPE", 1, 20240101, 20231231, 20991231, 30, 2, -10),
    ("SO3", "Z3", 99, 0, 20240105, 20240110, None, 1, 5),
    ("SO4", None, 2, 2024011, 20240105, 20240110, 50, 2, 0),
]


@pytest.fixture(scope="module")
def source(spark, scratch):
    return write_raw(spark, scratch / "small", {
        "crm_cust_info": CUSTOMERS, "erp_cust_az12": DEMOGRAPHICS, "erp_loc_a101": LOCATIONS,
        "crm_prd_info": PRODUCTS, "erp_px_cat_g1v2": CATEGORIES, "crm_sales_details": SALES})


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_newest_customer_record_wins(spark, source):
    df = jobs.silver_customers(spark, source)
    got = rows(df, "cst_id", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
               "cst_create_date")
    assert got == [
        (1, "Ann", "Smith", "Married", "Female", d("2021-01-01")),
        (2, "Bob", "Jones\t", "Single", "n/a", d("2022-05-05")),
        (3, "Cy", "Lone", "n/a", "n/a", d("2022-06-06")),
    ]


def test_versions_are_chained_per_raw_key(spark, source):
    df = jobs.silver_products(spark, source)
    got = {r["prd_id"]: (r["cat_id"], r["prd_key"], r["prd_cost"], r["prd_line"], r["prd_start_dt"],
                         r["prd_end_dt"]) for r in df.collect()}
    assert got[10] == ("AA_BB", "X1", 100, "Road", d("2023-01-01"), d("2024-02-29"))
    assert got[11] == ("AA_BB", "X1", 0, "Road", d("2024-03-01"), None)
    assert got[12] == ("CC_DD", "X1", 90, "Mountain", d("2023-06-01"), None)
    assert got[20][5] == d("2022-12-31") and got[21][5] is None
    assert got[30] == ("ZZ_QX", "Z3", 1, "n/a", d("2022-01-01"), None)


def test_customer_dimension(spark, source):
    df = jobs.dim_customers(spark, source)
    got = rows(df, "customer_key", "customer_id", "country", "gender", "birthdate")
    assert got == [
        (1, 1, "United States", "Female", d("1980-01-01")),
        (2, 2, "Germany", " M", d("1970-01-01")),
        (3, 2, "Germany", "Male", None),
        (4, 3, None, "n/a", None),
    ]


def test_product_dimension(spark, source):
    df = jobs.dim_products(spark, source)
    got = rows(df, "product_key", "product_id", "product_number", "category_id", "category")
    assert got == [
        (1, 30, "Z3", None, None),
        (2, 21, "Y2", "AA_BB", "Bikes"),
        (3, 12, "X1", "CC_DD", "Parts"),
        (4, 11, "X1", "AA_BB", "Bikes"),
    ]


def test_fact_multiplies_repeated_matches(spark, source):
    df = jobs.fact_sales(spark, source)
    got = rows(df, "order_number", "product_key", "customer_key", "order_date", "sales_amount", "price")
    assert got == [
        ("SO1", 3, 1, d("2024-03-10"), 20, 10),
        ("SO1", 4, 1, d("2024-03-10"), 20, 10),
        ("SO2", None, 1, d("2024-01-01"), 20, 15),
        ("SO3", 1, None, None, 5, 5),
        ("SO4", None, 2, None, 0, 25),
        ("SO4", None, 3, None, 0, 25),
    ]


@pytest.mark.parametrize("name,expected", [
    ("product_date_order", 1), ("duplicate_product_versions", 1), ("product_version_breaks", 1),
    ("duplicate_demographic_ids", 1), ("missing_product_categories", 1),
    ("orphan_sales_products", 2), ("orphan_sales_customers", 1), ("fact_fanout_audit", 2),
    ("sales_at_product_version", 5), ("duplicate_customer_ids", 0), ("invalid_customer_codes", 0),
    ("raw_duplicate_customer_ids", 1), ("raw_untrimmed_customer_names", 1),
    ("product_cost_issues", 1), ("missing_product_starts", 0), ("sales_date_order", 1),
    ("sales_dates_out_of_range", 1), ("location_country_issues", 0), ("category_checks", 1),
])
def test_checks_fire(spark, source, name, expected):
    assert getattr(jobs, name)(spark, source).count() == expected


def test_version_break_and_fanout_rows(spark, source):
    breaks = jobs.product_version_breaks(spark, source).collect()
    assert [(r["prd_id"], r["next_start_dt"]) for r in breaks] == [(10, d("2023-06-01"))]
    fanout = rows(jobs.fact_fanout_audit(spark, source), "order_number", "silver_rows", "fact_rows")
    assert fanout == [("SO1", 1, 2), ("SO4", 1, 2)]
    versions = rows(jobs.sales_at_product_version(spark, source), "order_number", "prd_id")
    assert versions == [("SO1", 11), ("SO1", 12), ("SO2", None), ("SO3", None), ("SO4", None)]


def test_summaries_on_empty_tables(spark, scratch):
    empty = write_raw(spark, scratch / "empty", {})
    assert jobs.fact_sales(spark, empty).count() == 0
    assert jobs.dim_customers(spark, empty).count() == 0
    counts = jobs.row_count_summary(spark, empty).collect()
    assert len(counts) == 6 and all(r["row_count"] == 0 for r in counts)
    summary = jobs.quality_summary(spark, empty).collect()
    assert len(summary) == 11 and all(r["issue_count"] == 0 for r in summary)
    checks = jobs.quality_checks_silver(spark, empty).collect()
    assert len(checks) == 49 and all(r["offending_rows"] == 0 for r in checks)
