"""Every query as a job of ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``.
Each job builds its inputs from those tables and returns a lazy DataFrame;
nothing is collected to the driver.  Jobs that write (loads, views,
streams) take their warehouse location as an argument and live in
``strata.plans.loads`` and ``strata.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import checks, profiles, reports
from strata.plans.gold import Gold
from strata.plans.silver import Silver
from strata.sources.extracts import extract_reject_summary as _reject_summary
from strata.sources.extracts import read_sales_extract as _parse_extract
from strata.sources.tables import RawTables, read_raw



def _silver(spark: SparkSession, source_dir: str) -> Silver:
    return Silver(spark, source_dir)


def _gold(spark: SparkSession, source_dir: str) -> Gold:
    return Gold(Silver(spark, source_dir))


# --- extracts ---------------------------------------------------------------

def read_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales extract lines parsed into typed rows; failing lines are kept
    with a reason and NULL fields."""
    return _parse_extract(spark, source_dir)


# --- silver -----------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM customers: one newest record per id, tidy names, decoded codes."""
    return _silver(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product versions: category split, cost filled, line decoded, ends derived."""
    return _silver(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed order lines: dates parsed, amounts and prices repaired."""
    return _silver(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP demographics: prefix stripped, future births nulled, gender mapped."""
    return _silver(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP locations: hyphen-free ids, spelled-out countries."""
    return _silver(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories copied with the load stamp."""
    return _silver(spark, source_dir).categories


# --- gold -------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with gapless surrogate keys."""
    return _gold(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of current versions with gapless surrogate keys."""
    return _gold(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with product and customer surrogate keys."""
    return _gold(spark, source_dir).fact_sales


# --- checks -----------------------------------------------------------------

def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on several silver rows."""
    return checks.duplicate_customer_ids(_silver(spark, source_dir))


def raw_duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ids held by several records."""
    return checks.raw_duplicate_customer_ids(RawTables(spark, source_dir))


def raw_untrimmed_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer names with outer spaces."""
    return checks.raw_untrimmed_customer_names(RawTables(spark, source_dir))


def invalid_customer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers with non-standard marital status or gender."""
    return checks.invalid_customer_codes(_silver(spark, source_dir))


def shared_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers shared by several silver customers."""
    return checks.shared_customer_keys(_silver(spark, source_dir))


def code_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct code values of five silver columns with row counts."""
    return checks.code_value_profile(_silver(spark, source_dir))


def orphan_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics rows of no customer."""
    return checks.orphan_demographics(_silver(spark, source_dir))


def duplicate_demographic_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on several demographics rows."""
    return checks.duplicate_demographic_ids(_silver(spark, source_dir))


def birth_date_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Future or implausibly early birth dates."""
    return checks.birth_date_checks(_silver(spark, source_dir))


def invalid_erp_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics rows with a non-standard gender."""
    return checks.invalid_erp_gender(_silver(spark, source_dir))


def orphan_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location rows of no customer."""
    return checks.orphan_locations(_silver(spark, source_dir))


def duplicate_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on several location rows."""
    return checks.duplicate_location_ids(_silver(spark, source_dir))


def location_country_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hyphenated ids, blank countries and unmapped country codes."""
    return checks.location_country_issues(_silver(spark, source_dir))


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids on several silver rows."""
    return checks.duplicate_product_ids(_silver(spark, source_dir))


def product_cost_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with missing or negative cost."""
    return checks.product_cost_issues(_silver(spark, source_dir))


def invalid_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with a non-standard product line."""
    return checks.invalid_product_lines(_silver(spark, source_dir))


def product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions ending before they start."""
    return checks.product_date_order(_silver(spark, source_dir))


def missing_product_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions without a start date."""
    return checks.missing_product_starts(_silver(spark, source_dir))


def duplicate_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers with several versions starting on one date."""
    return checks.duplicate_product_versions(_silver(spark, source_dir))


def product_version_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive product versions."""
    return checks.product_version_breaks(_silver(spark, source_dir))


def missing_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids used by products but absent from the categories."""
    return checks.missing_product_categories(_silver(spark, source_dir))


def category_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing category ids and blank category names."""
    return checks.category_checks(_silver(spark, source_dir))


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose product matches no product version."""
    return checks.orphan_sales_products(_silver(spark, source_dir))


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose customer matches no customer."""
    return checks.orphan_sales_customers(_silver(spark, source_dir))


def missing_sales_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales missing an order number, product key or customer id."""
    return checks.missing_sales_keys(_silver(spark, source_dir))


def sales_dates_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales dated before 1900 or after the run clock."""
    return checks.sales_dates_out_of_range(_silver(spark, source_dir))


def sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales ordered after they shipped or fell due."""
    return checks.sales_date_order(_silver(spark, source_dir))


def sales_amount_formula(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose amount is not quantity times absolute price."""
    return checks.sales_amount_formula(_silver(spark, source_dir))


def sales_quantity_price_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with a missing or non-positive quantity or price."""
    return checks.sales_quantity_price_issues(_silver(spark, source_dir))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order, product and customer combinations on several sales lines."""
    return checks.duplicate_sales_lines(_silver(spark, source_dir))


def row_count_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six silver tables."""
    silver = _silver(spark, source_dir)
    return checks.row_count_summary({t: silver.table(t) for t in checks.SUMMARY_TABLES})


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue counts of eleven critical silver rules."""
    return checks.quality_summary(_silver(spark, source_dir))


def quality_checks_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending row counts of all 49 numbered silver checks."""
    return checks.quality_checks(_silver(spark, source_dir))


# --- reports ----------------------------------------------------------------

def sales_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, customers, quantity and lines."""
    return reports.sales_trend_monthly(_gold(spark, source_dir))


def cumulative_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with its running total."""
    return reports.cumulative_sales_by_month(_gold(spark, source_dir))


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasing summary per customer."""
    return reports.customer_report(_gold(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales performance per product number."""
    return reports.product_performance(_gold(spark, source_dir))


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, customers and lines per customer country."""
    return reports.sales_by_country(_gold(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and its share per product category."""
    return reports.sales_by_category(_gold(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product numbers with the highest revenue."""
    return reports.top_products_by_revenue(_gold(spark, source_dir))


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity and lines per product line and subcategory."""
    return reports.sales_by_product_line(_gold(spark, source_dir))


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, customers and lines per ten-year customer age band."""
    return reports.customer_age_bands(_gold(spark, source_dir))


def extract_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded and rejected raw sales extract lines per file."""
    return _reject_summary(_parse_extract(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order lines, amount, quantity, products, date and customers."""
    return reports.order_totals(_silver(spark, source_dir))


def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    return reports.approx_customers_by_month(_silver(spark, source_dir))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.shipping_lead_times(_silver(spark, source_dir))


def sales_at_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the product version valid on its order date."""
    return reports.sales_at_product_version(_silver(spark, source_dir))


def fact_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines multiplied by repeated dimension matches."""
    return reports.fact_fanout_audit(_gold(spark, source_dir))


def fact_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows lacking product or customer keys."""
    return reports.fact_key_coverage(_gold(spark, source_dir))


def quality_checks_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue counts of the star schema's keys, references and grain."""
    return checks.quality_checks_gold(_gold(spark, source_dir))


def late_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that arrive after later-dated lines of their extract."""
    return reports.late_sales_lines(read_raw(spark, source_dir, "crm_sales_arrivals"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month who order again, and their revenue."""
    return reports.customer_retention(_silver(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, with their lift."""
    return reports.products_bought_together(_silver(spark, source_dir))


def product_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin per product and year."""
    return reports.product_margins(_silver(spark, source_dir))


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every buying customer."""
    return reports.customer_value_scores(_silver(spark, source_dir))


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """A profile of every column of the raw tables."""
    return profiles.profile_raw_tables(RawTables(spark, source_dir))


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and revenue per month, layer by layer."""
    return profiles.reconcile_layers(_gold(spark, source_dir))
