"""Summaries agree with the detailed checks; estimates stay within bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans.silver import Silver


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


def test_approximate_customers_within_five_percent(spark, source):
    estimate = {r["order_month"]: (r["lines"], r["approx_customers"])
                for r in jobs.approx_customers_by_month(spark, source).collect()}
    sales = Silver(spark, source).sales.where(F.col("sls_order_dt").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in sales.groupBy(F.trunc("sls_order_dt", "month")).agg(
        F.count(F.lit(1)), F.countDistinct("sls_cust_id")).collect()}
    assert estimate.keys() == exact.keys()
    for month, (lines, customers) in exact.items():
        assert estimate[month][0] == lines
        assert abs(estimate[month][1] - customers) <= 0.05 * customers
    again = {r["order_month"]: r["approx_customers"]
             for r in jobs.approx_customers_by_month(spark, source).collect()}
    assert again == {m: v[1] for m, v in estimate.items()}


CHECK_QUERIES = {
    "1.1": "duplicate_customer_ids", "1.9": "shared_customer_keys", "2.1": "duplicate_product_ids",
    "2.3": "product_cost_issues", "2.5": "invalid_product_lines", "2.6": "product_date_order",
    "2.7": "missing_product_starts", "2.8": "duplicate_product_versions",
    "2.9": "product_version_breaks", "3.1": "orphan_sales_products",
    "3.2": "orphan_sales_customers", "3.3": "missing_sales_keys", "3.4": "sales_dates_out_of_range",
    "3.5": "sales_date_order", "3.6": "sales_amount_formula", "3.9": "duplicate_sales_lines",
    "4.1": "orphan_demographics", "4.2": "duplicate_demographic_ids", "4.6": "invalid_erp_gender",
    "5.1": "orphan_locations", "5.2": "duplicate_location_ids", "6.3": "missing_product_categories",
}


def test_numbered_checks_agree_with_named_queries(spark, source):
    counts = {r["check_id"]: r["offending_rows"]
              for r in jobs.quality_checks_silver(spark, source).collect()}
    assert len(counts) == 49
    for check_id, name in CHECK_QUERIES.items():
        assert counts[check_id] == getattr(jobs, name)(spark, source).count(), name
    issues = jobs.sales_quantity_price_issues(spark, source)
    assert counts["3.7"] == issues.where(F.col("issue") == "quantity").count()
    assert counts["3.8"] == issues.where(F.col("issue") == "price").count()
    summary = {r["quality_check"]: r["issue_count"] for r in jobs.quality_summary(spark, source).collect()}
    assert summary["Duplicate Customer IDs"] == counts["1.1"]
    assert summary["Orphan Sales Product Keys"] == counts["3.1"]
    assert summary["Invalid Sales Amounts"] == counts["3.6"]
    assert summary["Invalid Sales Quantities"] == counts["3.7"]
    assert summary["Future Birth Dates"] == counts["4.3"]
