"""Results do not depend on input order or partitioning, and keys are 1..N."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.schemas import TABLES
from strata.sources.tables import read_raw
from support import spark_rows

QUERIES = ["silver_customers", "silver_products", "dim_customers", "dim_products", "fact_sales",
           "product_version_breaks", "customer_report", "duplicate_sales_lines"]


@pytest.fixture(scope="module")
def folders(spark, data_dir, scratch):
    original = str(data_dir / "odd")
    shuffled = scratch / "odd_shuffled"
    for name in TABLES:
        df = read_raw(spark, original, name)
        df.orderBy(F.rand(3)).repartition(5).write.parquet(str(shuffled / f"{name}.parquet"))
    return original, str(shuffled)


@pytest.mark.parametrize("name", QUERIES)
def test_order_and_partitioning_do_not_matter(spark, folders, name):
    original, shuffled = folders
    job = getattr(jobs, name)
    assert spark_rows(job(spark, shuffled)) == spark_rows(job(spark, original))


def test_keys_are_exactly_one_to_n(spark, folders):
    original, _ = folders
    for name, key in [("dim_customers", "customer_key"), ("dim_products", "product_key")]:
        keys = sorted(r[0] for r in getattr(jobs, name)(spark, original).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
