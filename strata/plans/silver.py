"""Silver layer: cleanse each raw table into its silver form.

Each ``cleanse_*`` function is a pure DataFrame-to-DataFrame transform of one
raw table; the matching ``silver_*`` job reads that table from a folder.
Only customers drop rows (missing ids and superseded records); every other
table keeps one row per input row, repeats included.  Every silver row is
stamped with the run clock in ``dwh_create_date``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import AS_OF
from strata.functions import (
    ci_sql,
    decode_codes,
    derive_unit_price,
    null_future_dates,
    parse_int_date,
    repair_amount,
    split_category,
    split_product_number,
    stamp_load_time,
    standardize_values,
    strip_prefix,
    strip_separators,
)
from strata.operators.dedup import keep_latest
from strata.operators.versions import close_validity
from strata.sources.tables import RawTables

# Code lists of the CRM system: marital status, gender and product line.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP values: gender codes (matched untrimmed) and country codes (trimmed).
ERP_GENDER = {"M": "Male", "F": "Female"}
COUNTRY = {"US": "United States", "USA": "United States", "DE": "Germany"}


def cleanse_customers(raw: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Drop rows without an id, keep each id's newest record, tidy the text.

    The newest record has the latest creation date; an undated record loses
    to any dated one.  Names lose leading and trailing spaces (tabs stay);
    marital status and gender codes are decoded, unknown codes to 'n/a'.
    """
    return tidy_customers(keep_latest(raw.where(F.col("cst_id").isNotNull()), ["cst_id"],
                                      F.col("cst_create_date")), as_of)


def tidy_customers(records: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Customer records with tidy names and spelled-out codes, row by row."""
    return stamp_load_time(records.select(
        "cst_id",
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER).alias("cst_gndr"),
        "cst_create_date",
    ), as_of)


def cleanse_products(raw: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Split the category from the product key, fill cost, decode the line and
    re-derive validity ends.

    Versions are chained per *raw* key (category prefix included): one
    product number filed under two categories forms two chains.  The end of
    a version is the day before the next version starts; the last is open.
    """
    return tidy_products(close_validity(
        raw, [ci_sql("prd_key")], "prd_start_dt",
        tiebreak=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"], name="_end"), as_of)


def tidy_products(records: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Product records cleansed row by row, with the end date in ``_end`` if they have one."""
    end = ["_end"] if "_end" in records.columns else []
    return stamp_load_time(records.select(
        "prd_id",
        split_category("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        *[F.col(c).alias("prd_end_dt") for c in end],
    ), as_of)


def cleanse_sales(raw: DataFrame, as_of: _dt.datetime = AS_OF, strict_dates: bool = True) -> DataFrame:
    """Parse integer dates and repair amounts and prices, in one projection.

    Amount and price rules both read the raw values.  No shuffle: the job is
    a single map over the scan.
    """
    return stamp_load_time(raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derive_unit_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ), as_of)


def cleanse_demographics(raw: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Strip the NAS prefix from ids, null future birth dates, map gender codes.

    Gender is matched without trimming: ' M' is not a code and passes as is.
    """
    return stamp_load_time(raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        standardize_values("gen", ERP_GENDER, trim=False).alias("gen"),
    ), as_of)


def cleanse_locations(raw: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Remove hyphens from ids; trim countries and spell out country codes."""
    return stamp_load_time(raw.select(
        strip_separators("cid", "-").alias("cid"),
        standardize_values("cntry", COUNTRY, trim=True).alias("cntry"),
    ), as_of)


def cleanse_categories(raw: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Categories are copied unchanged."""
    return stamp_load_time(raw.select("id", "cat", "subcat", "maintenance"), as_of)


CLEANSERS = {
    "crm_cust_info": cleanse_customers,
    "crm_prd_info": cleanse_products,
    "crm_sales_details": cleanse_sales,
    "erp_cust_az12": cleanse_demographics,
    "erp_loc_a101": cleanse_locations,
    "erp_px_cat_g1v2": cleanse_categories,
}


class Silver:
    """The six silver tables of one raw folder, built lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF):
        self.raw = RawTables(spark, source_dir)
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = CLEANSERS[name](getattr(self.raw, name), self.as_of)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("crm_cust_info")

    @property
    def products(self) -> DataFrame:
        return self.table("crm_prd_info")

    @property
    def product_records(self) -> DataFrame:
        """Silver products without end dates, which need no look at a product's next version."""
        return tidy_products(self.raw.crm_prd_info, self.as_of)

    @property
    def sales(self) -> DataFrame:
        return self.table("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self.table("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.table("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.table("erp_px_cat_g1v2")
