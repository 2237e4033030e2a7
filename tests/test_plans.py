"""Physical plan properties the jobs are designed around."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata import jobs
from strata.operators.keys import assign_surrogate_key
from strata.plans.gold import CUSTOMER_ORDER, CUSTOMERS_SQL
from strata.plans.silver import Silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = ["silver_customers", "silver_products", "silver_sales", "dim_customers", "dim_products",
        "fact_sales", "quality_checks_silver", "quality_summary", "product_version_breaks",
        "customer_report", "product_performance", "sales_by_category", "fact_fanout_audit",
        "sales_at_product_version", "read_sales_extract", "order_totals", "sales_by_product_line",
        "extract_reject_summary"]


def plan_text(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian_operators(spark, source, name):
    text = plan_text(getattr(jobs, name)(spark, source))
    assert not [n for n in PYTHON_NODES + CROSS_NODES if n in text]


@pytest.mark.parametrize("name", ["silver_sales", "silver_demographics", "silver_locations",
                                  "silver_categories", "read_sales_extract"])
def test_row_wise_cleansing_does_not_shuffle(spark, source, name):
    assert "Exchange" not in plan_text(getattr(jobs, name)(spark, source))


def test_scan_reads_only_needed_columns(spark, source):
    text = plan_text(jobs.shipping_lead_times(spark, source))
    read = [line for line in text.splitlines() if "crm_sales_details" in line][0]
    assert "sls_order_dt" in read and "sls_ship_dt" in read
    assert "sls_prd_key" not in read and "sls_due_dt" not in read


def test_numbering_never_moves_all_rows_to_one_task(spark, source):
    silver = Silver(spark, source)
    enriched = spark.sql(CUSTOMERS_SQL, customers=silver.customers,
                         demographics=silver.demographics, locations=silver.locations)
    lines = [line.strip(" +-:*") for line in plan_text(
        assign_surrogate_key(enriched, CUSTOMER_ORDER, "customer_key", 4)).splitlines()]
    singles = [i for i, line in enumerate(lines) if line.startswith("Exchange SinglePartition")]
    assert singles, "the bucket offsets are summed in one task"
    for i in singles:
        # Only the per-bucket counts (one row per bucket) reach a single task.
        assert lines[i + 1].startswith("HashAggregate")


def test_customer_dedup_limits_before_the_shuffle(spark, source):
    assert "WindowGroupLimit" in plan_text(jobs.silver_customers(spark, source))


def test_products_are_gathered_by_order_in_one_shuffle(spark, source):
    from strata.operators.pairs import value_blocks

    lines = Silver(spark, source).sales.selectExpr("sls_ord_num AS o", "sls_prd_key AS p").dropna()
    assert plan_text(value_blocks(lines.repartition("o").distinct(), "o", "p")).count("Exchange") == 1


def test_few_repeated_keys_are_sent_to_the_sales(spark, source):
    """Also where the estimated size of the dimensions rules out a broadcast."""
    from strata.plans.gold import Gold
    from strata.plans.reports import fact_fanout_audit

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(fact_fanout_audit(Gold(Silver(spark, source), broadcast_rows=10_000)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert text.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in text


def test_order_totals_shuffle_each_line_once(spark, source):
    text = plan_text(jobs.order_totals(spark, source))
    assert text.count("Exchange") == 1 and "Expand" not in text


@pytest.mark.parametrize("name", ["product_performance", "customer_report"])
def test_lines_are_dealt_out_before_distinct_values_are_counted(spark, source, name):
    """Otherwise one task holds three copies of all lines in its part of a file."""
    lines = [line.strip(" +-:*|") for line in plan_text(getattr(jobs, name)(spark, source)).splitlines()]
    below = lines[next(i for i, line in enumerate(lines) if line.startswith("Expand")) + 1:]
    first = next(line for line in below if not line.startswith(("Project", "Filter")))
    assert first.startswith("Exchange hashpartitioning")


def test_small_dimensions_are_broadcast_into_the_fact(spark, source):
    text = plan_text(jobs.fact_sales(spark, source))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


def test_fact_falls_back_to_sort_merge_joins(spark, source):
    """With broadcasting switched off the dimensions are sort-merge joined,
    and the fact is the same."""
    from strata.plans.gold import Gold

    expected = sorted(map(tuple, jobs.fact_sales(spark, source).collect()), key=repr)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gold = Gold.from_source(spark, source)
        assert gold.broadcast_rows == 0
        fact = gold.fact_sales
        text = plan_text(fact)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        assert sorted(map(tuple, fact.collect()), key=repr) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
