"""Gold layer: the star schema.

``dim_customers`` and ``dim_products`` enrich silver rows with ERP lookups
and number them with gapless surrogate keys; ``fact_sales`` swaps each sale's
business keys for those surrogate keys.  The three objects are defined once
as SQL over named inputs, so the same definition serves DataFrame jobs
(inputs are DataFrames) and published views (inputs are silver tables).

Lookups are left joins on text compared ignoring case and trailing spaces.
A repeated lookup key multiplies rows; that is reported by the checks, not
hidden.  Join strategy is left to Spark: small sides are broadcast by size
statistics or at run time by adaptive execution, large ones are sort-merge
joined with skewed partitions split.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import AS_OF
from strata.functions.text import ci, ci_sql
from strata.operators.joins import enrich
from strata.operators.keys import assign_surrogate_key, numbering_view_sql
from strata.plans.silver import Silver
from strata.schemas import GOLD_DDL, column_names
from strata.sources.materialize import broadcast_row_limit, materialize

CUSTOMER_COLUMNS = column_names(GOLD_DDL["dim_customers"])[1:]
PRODUCT_COLUMNS = column_names(GOLD_DDL["dim_products"])[1:]

# Customer keys follow the customer id; the remaining columns break ties
# between one customer's rows multiplied by repeated ERP matches.
CUSTOMER_ORDER = ["customer_id", "customer_number", "first_name", "last_name", "country",
                  "marital_status", "gender", "birthdate", "create_date"]
# Product keys follow (start date, product number), then the other columns.
PRODUCT_ORDER = ["start_date", "product_number", "product_id", "product_name", "category_id",
                 "category", "subcategory", "maintenance", "cost", "product_line"]

CUSTOMERS_SQL = f"""
SELECT
  ci.cst_id AS customer_id,
  ci.cst_key AS customer_number,
  ci.cst_firstname AS first_name,
  ci.cst_lastname AS last_name,
  la.cntry AS country,
  ci.cst_marital_status AS marital_status,
  CASE WHEN {ci_sql('ci.cst_gndr')} <> 'N/A' THEN ci.cst_gndr
       ELSE coalesce(ca.gen, 'n/a') END AS gender,
  ca.bdate AS birthdate,
  ci.cst_create_date AS create_date
FROM {{customers}} ci
LEFT JOIN {{demographics}} ca ON {ci_sql('ci.cst_key')} = {ci_sql('ca.cid')}
LEFT JOIN {{locations}} la ON {ci_sql('ci.cst_key')} = {ci_sql('la.cid')}
"""

PRODUCTS_SQL = f"""
SELECT
  pn.prd_id AS product_id,
  pn.prd_key AS product_number,
  pn.prd_nm AS product_name,
  pc.id AS category_id,
  pc.cat AS category,
  pc.subcat AS subcategory,
  pc.maintenance AS maintenance,
  pn.prd_cost AS cost,
  pn.prd_line AS product_line,
  pn.prd_start_dt AS start_date
FROM {{products}} pn
LEFT JOIN {{categories}} pc ON {ci_sql('pn.cat_id')} = {ci_sql('pc.id')}
WHERE pn.prd_end_dt IS NULL
"""

FACT_SQL = f"""
SELECT
  sd.sls_ord_num AS order_number,
  pr.product_key AS product_key,
  cu.customer_key AS customer_key,
  sd.sls_order_dt AS order_date,
  sd.sls_ship_dt AS shipping_date,
  sd.sls_due_dt AS due_date,
  sd.sls_sales AS sales_amount,
  sd.sls_quantity AS quantity,
  sd.sls_price AS price
FROM {{sales}} sd
LEFT JOIN (SELECT product_key, {ci_sql('product_number')} AS product_match FROM {{products}}) pr
       ON {ci_sql('sd.sls_prd_key')} = pr.product_match
LEFT JOIN (SELECT customer_key, customer_id FROM {{customers}}) cu
       ON sd.sls_cust_id = cu.customer_id
"""


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                        buckets: int | None = None) -> DataFrame:
    """Customer dimension from silver customers, demographics and locations."""
    spark = customers.sparkSession
    enriched = spark.sql(CUSTOMERS_SQL, customers=customers, demographics=demographics,
                         locations=locations)
    return assign_surrogate_key(enriched, CUSTOMER_ORDER, "customer_key", buckets)


def build_dim_products(products: DataFrame, categories: DataFrame,
                       buckets: int | None = None) -> DataFrame:
    """Product dimension: current versions enriched with their category."""
    spark = products.sparkSession
    enriched = spark.sql(PRODUCTS_SQL, products=products, categories=categories)
    return assign_surrogate_key(enriched, PRODUCT_ORDER, "product_key", buckets)


FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]
# Dimension attributes carried along for reports, so a report does not join
# the dimensions a second time.
DETAIL_PRODUCT_COLUMNS = ["product_number", "category", "subcategory", "product_line"]
DETAIL_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "country", "birthdate"]


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                     broadcast_products: bool = False, broadcast_customers: bool = False,
                     detail: bool = False) -> DataFrame:
    """Sales fact: each silver sale with the surrogate keys of its matches.

    Every sale takes the *current* product version, whatever its date.  A
    dimension is broadcast only when the caller has checked its size;
    otherwise Spark chooses the join and splits skewed sales partitions.
    With ``detail`` the matched dimension attributes are kept as well.
    """
    joined = enrich(sales, dim_products, {"sls_prd_key": "product_number"},
                    ["product_key", *(DETAIL_PRODUCT_COLUMNS if detail else [])], broadcast_products)
    joined = enrich(joined, dim_customers, {"sls_cust_id": "customer_id"},
                    ["customer_key", *(DETAIL_CUSTOMER_COLUMNS if detail else [])], broadcast_customers)
    out = [F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
           F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
           F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
           F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price")]
    if detail:
        out += DETAIL_PRODUCT_COLUMNS + DETAIL_CUSTOMER_COLUMNS
    return joined.select(*out)


class Gold:
    """The star schema of one raw folder.

    Each dimension is built once, stored in the shared checkpoint folder and
    counted; the fact and every report read the stored rows, so keys agree
    within the run and no dimension is recomputed.  A dimension is broadcast
    into the fact join only when its row count is under the broadcast limit.
    """

    def __init__(self, silver: Silver, broadcast_rows: int | None = None):
        self.silver = silver
        self._dims: dict[str, tuple[DataFrame, int]] = {}
        self._broadcast_rows = broadcast_rows

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> "Gold":
        return cls(Silver(spark, source_dir, as_of))

    @property
    def broadcast_rows(self) -> int:
        if self._broadcast_rows is None:
            self._broadcast_rows = broadcast_row_limit(self.silver.raw.spark)
        return self._broadcast_rows

    def _dimension(self, name: str, build) -> tuple[DataFrame, int]:
        if name not in self._dims:
            self._dims[name] = materialize(build())
        return self._dims[name]

    @property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return self._dimension("customers", lambda: build_dim_customers(
            s.customers, s.demographics, s.locations))[0]

    @property
    def dim_products(self) -> DataFrame:
        s = self.silver
        return self._dimension("products", lambda: build_dim_products(s.products, s.categories))[0]

    def build_dimensions(self) -> None:
        """Build and store both dimensions, as two concurrent Spark jobs."""
        missing = [n for n in ("customers", "products") if n not in self._dims]
        if len(missing) < 2:
            for name in missing:
                getattr(self, f"dim_{name}")
            return
        with ThreadPoolExecutor(max_workers=2) as pool:
            for future in [pool.submit(lambda: self.dim_customers),
                           pool.submit(lambda: self.dim_products)]:
                future.result()

    def _fact(self, detail: bool) -> DataFrame:
        self.build_dimensions()
        customers, products = self.dim_customers, self.dim_products
        customer_rows, product_rows = self._dims["customers"][1], self._dims["products"][1]
        return build_fact_sales(self.silver.sales, products, customers,
                                broadcast_products=product_rows <= self.broadcast_rows,
                                broadcast_customers=customer_rows <= self.broadcast_rows,
                                detail=detail)

    def spelling(self, dimension: str, column: str) -> DataFrame:
        """One row per text value of a dimension column, ignoring case and
        trailing spaces: ``_match`` (the comparison form) and the smallest
        spelling.  Aggregating on ``_match`` and joining this afterwards keeps
        string minimums out of large aggregations."""
        dim = self.dim_products if dimension == "products" else self.dim_customers
        rows = self._dims[dimension][1]
        table = (dim.select(ci(F.col(column)).alias("_match"), F.col(column)).distinct()
                    .groupBy("_match").agg(F.min(column).alias(column)))
        return F.broadcast(table) if rows <= self.broadcast_rows else table

    @property
    def fact_sales(self) -> DataFrame:
        return self._fact(detail=False)

    @property
    def fact_detail(self) -> DataFrame:
        """The fact with product number, category, subcategory and line and
        customer id, number, country and birth date of the matched dimension
        rows (NULL when unmatched)."""
        return self._fact(detail=True)


def gold_view_sql(spark: SparkSession, silver_tables: dict[str, str], dim_views: dict[str, str],
                  new_folder: Callable[[], str], buckets: int | None = None) -> dict[str, str]:
    """View text of the three gold objects over named silver tables.

    Key boundaries are sampled from the current silver data and kept in folders
    from ``new_folder``; later data changes only affect bucket balance, not keys.
    """
    customers_src = CUSTOMERS_SQL.format(customers=silver_tables["crm_cust_info"],
                                         demographics=silver_tables["erp_cust_az12"],
                                         locations=silver_tables["erp_loc_a101"])
    products_src = PRODUCTS_SQL.format(products=silver_tables["crm_prd_info"],
                                       categories=silver_tables["erp_px_cat_g1v2"])
    return {
        "dim_customers": numbering_view_sql(spark, customers_src, CUSTOMER_COLUMNS,
                                            CUSTOMER_ORDER, "customer_key", new_folder(), buckets),
        "dim_products": numbering_view_sql(spark, products_src, PRODUCT_COLUMNS,
                                           PRODUCT_ORDER, "product_key", new_folder(), buckets),
        "fact_sales": FACT_SQL.format(sales=silver_tables["crm_sales_details"],
                                      products=dim_views["dim_products"],
                                      customers=dim_views["dim_customers"]),
    }
