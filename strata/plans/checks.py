"""Silver data-quality checks and summaries.

Every named check is a configuration of the generic operators in
``strata.operators.quality`` over the silver tables.  Checks marked
*zero* should return nothing on correctly cleansed data; *review* checks
list rows or values for a person to judge.  ``quality_checks`` runs all 49
numbered rules and reports each rule's offending row count.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.config import AS_OF
from strata.functions import ci, ci_sql, expected_amount
from strata.operators import quality as Q
from strata.operators.versions import version_breaks
from strata.plans.gold import Gold
from strata.plans.silver import Silver
from strata.sources.tables import RawTables

# Standard values after cleansing.
MARITAL_VALUES = ("Married", "Single", "n/a")
GENDER_VALUES = ("Male", "Female", "n/a")
PRODUCT_LINE_VALUES = ("Mountain", "Road", "Other Sales", "Touring", "n/a")
# Country codes that cleansing must have spelled out.
COUNTRY_CODES = ("USA", "US", "DE")
EARLIEST_DATE = _dt.date(1900, 1, 1)
EARLIEST_BIRTH = _dt.date(1924, 1, 1)

SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
PRODUCT_COLUMNS = ["prd_id", "prd_key", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]


# --- customers -------------------------------------------------------------

def duplicate_customer_ids(silver: Silver) -> DataFrame:
    """Customer ids on several silver rows (none after deduplication)."""
    return Q.check_unique(silver.customers, ["cst_id"])


def raw_duplicate_customer_ids(raw: RawTables) -> DataFrame:
    """Raw customer ids held by several records, with how many are dated."""
    df = raw.crm_cust_info
    return (df.groupBy("cst_id")
              .agg(F.count(F.lit(1)).alias("duplicate_count"),
                   F.count("cst_create_date").alias("dated_rows"))
              .where(F.col("duplicate_count") > 1))


def raw_untrimmed_customer_names(raw: RawTables) -> DataFrame:
    """Raw customers whose first or last name has outer spaces."""
    return Q.check_trimmed(raw.crm_cust_info, ["cst_firstname", "cst_lastname"]).select(
        "cst_id", "cst_firstname", "cst_lastname")


def customer_code_issues(df: DataFrame) -> dict[str, Column]:
    return {
        "marital_status": Q.not_accepted("cst_marital_status", MARITAL_VALUES),
        "gender": Q.not_accepted("cst_gndr", GENDER_VALUES),
    }


def invalid_customer_codes(silver: Silver) -> DataFrame:
    """Silver customers with a non-standard marital status or gender."""
    df = silver.customers
    issues = customer_code_issues(df)
    return df.where(issues["marital_status"] | issues["gender"]).select(
        "cst_id", "cst_marital_status", "cst_gndr")


def shared_customer_keys(silver: Silver) -> DataFrame:
    """Customer numbers shared by several silver customers."""
    return Q.check_unique(silver.customers, ["cst_key"], ignore_nulls=True)


# --- code values -----------------------------------------------------------

PROFILED_CODES = [
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
]


def code_value_profile(silver: Silver) -> DataFrame:
    """Distinct standardized code values of five silver columns, with counts."""
    parts = [Q.profile_values(silver.table(t), c).select(
                 F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count")
             for t, c in PROFILED_CODES]
    return reduce(DataFrame.unionAll, parts).orderBy(
        "table_name", "column_name", F.col("value").asc_nulls_first())


# --- demographics and locations ---------------------------------------------

def orphan_demographics(silver: Silver) -> DataFrame:
    """Demographics rows whose customer id matches no customer number."""
    return Q.check_references(silver.demographics, silver.customers, {"cid": "cst_key"}).select(
        "cid", "bdate", "gen")


def duplicate_demographic_ids(silver: Silver) -> DataFrame:
    return Q.check_unique(silver.demographics, ["cid"])


def birth_date_issues(df: DataFrame, as_of: _dt.datetime = AS_OF) -> dict[str, Column]:
    return {
        "future": Q.outside_dates(["bdate"], hi=as_of.date()),
        "too_old": Q.outside_dates(["bdate"], lo=EARLIEST_BIRTH),
    }


def birth_date_checks(silver: Silver) -> DataFrame:
    """Birth dates in the future or before 1924."""
    df = silver.demographics
    return Q.explode_issues(df, birth_date_issues(df, silver.as_of), ["cid", "bdate"])


def invalid_erp_gender(silver: Silver) -> DataFrame:
    """Demographics rows whose gender is not a standard value."""
    return Q.check_accepted_values(silver.demographics, "gen", GENDER_VALUES).select("cid", "gen")


def orphan_locations(silver: Silver) -> DataFrame:
    return Q.check_references(silver.locations, silver.customers, {"cid": "cst_key"}).select(
        "cid", "cntry")


def duplicate_location_ids(silver: Silver) -> DataFrame:
    return Q.check_unique(silver.locations, ["cid"])


def location_country_issues(silver: Silver) -> DataFrame:
    """Locations with hyphenated ids, blank countries or unmapped codes."""
    df = silver.locations
    issues = {
        "hyphen": F.coalesce(F.col("cid").contains("-"), F.lit(False)),
        "blank": Q.blank("cntry"),
        "code": F.coalesce(ci(F.col("cntry")).isin(list(COUNTRY_CODES)), F.lit(False)),
    }
    return Q.explode_issues(df, issues, ["cid", "cntry"])


# --- products and categories ------------------------------------------------

def duplicate_product_ids(silver: Silver) -> DataFrame:
    return Q.check_unique(silver.product_records, ["prd_id"])


def product_cost_issues(silver: Silver) -> DataFrame:
    return Q.check_minimum(silver.products, "prd_cost", 0).select(*PRODUCT_COLUMNS)


def invalid_product_lines(silver: Silver) -> DataFrame:
    return Q.check_accepted_values(silver.products, "prd_line", PRODUCT_LINE_VALUES).select(
        *PRODUCT_COLUMNS)


def product_date_order(silver: Silver) -> DataFrame:
    """Versions ending before they start."""
    return Q.check_ordering(silver.products, [("prd_start_dt", "prd_end_dt")]).select(
        *PRODUCT_COLUMNS)


def missing_product_starts(silver: Silver) -> DataFrame:
    return Q.check_not_null(silver.products, ["prd_start_dt"]).select(*PRODUCT_COLUMNS)


def duplicate_product_versions(silver: Silver) -> DataFrame:
    """Product numbers with several versions starting on one date."""
    return Q.check_unique(silver.product_records, ["prd_key", "prd_start_dt"])


def product_version_breaks(silver: Silver) -> DataFrame:
    """Versions whose end is not the day before the next version of the same
    product number starts."""
    df = silver.products
    return version_breaks(df, [ci_sql("prd_key")], "prd_start_dt", "prd_end_dt",
                          tiebreak=["prd_id", "cat_id", "prd_end_dt"]).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "next_start_dt")


def missing_product_categories(silver: Silver) -> DataFrame:
    """Distinct category ids of products that have no category row."""
    return Q.check_references(silver.product_records, silver.categories, {"cat_id": "id"}, distinct=True)


def category_checks(silver: Silver) -> DataFrame:
    """Categories with repeated or missing ids, or blank names."""
    df = Q.with_group_size(silver.categories, ["id"], "_holders")
    issues = {
        "duplicate_id": F.col("id").isNotNull() & (F.col("_holders") > 1),
        "null_id": F.col("id").isNull(),
        "blank_name": Q.blank("cat") | Q.blank("subcat"),
    }
    return Q.explode_issues(df, issues, ["id", "cat", "subcat", "maintenance"])


# --- sales ------------------------------------------------------------------

def orphan_sales_products(silver: Silver) -> DataFrame:
    """Sales whose product key matches no product version."""
    return Q.check_references(silver.sales, silver.product_records, {"sls_prd_key": "prd_key"}).select(
        *SALES_COLUMNS)


def orphan_sales_customers(silver: Silver) -> DataFrame:
    return Q.check_references(silver.sales, silver.customers, {"sls_cust_id": "cst_id"}).select(
        *SALES_COLUMNS)


def missing_sales_keys(silver: Silver) -> DataFrame:
    return Q.check_not_null(silver.sales, ["sls_ord_num", "sls_prd_key", "sls_cust_id"]).select(
        *SALES_COLUMNS)


def sales_dates_out_of_range(silver: Silver) -> DataFrame:
    """Sales dated before 1900 or after the run clock (future due dates too)."""
    cond = Q.outside_dates(["sls_order_dt", "sls_ship_dt", "sls_due_dt"],
                           lo=EARLIEST_DATE, hi=silver.as_of.date())
    return silver.sales.where(cond).select(*SALES_COLUMNS)


def sales_date_order(silver: Silver) -> DataFrame:
    return Q.check_ordering(silver.sales, [("sls_order_dt", "sls_ship_dt"),
                                           ("sls_order_dt", "sls_due_dt")]).select(*SALES_COLUMNS)


def sales_amount_formula(silver: Silver) -> DataFrame:
    """Sales whose amount is not quantity times absolute price."""
    return Q.check_formula(silver.sales, "sls_sales",
                           expected_amount("sls_quantity", "sls_price"), "expected_sales").select(
        "sls_ord_num", "sls_sales", "sls_quantity", "sls_price", "expected_sales")


def sales_quantity_price_issues(silver: Silver) -> DataFrame:
    df = silver.sales
    issues = {"quantity": Q.below_minimum("sls_quantity", 0, inclusive=False),
              "price": Q.below_minimum("sls_price", 0, inclusive=False)}
    return Q.explode_issues(df, issues, ["sls_ord_num", "sls_prd_key", "sls_cust_id",
                                         "sls_sales", "sls_quantity", "sls_price"])


def duplicate_sales_lines(silver: Silver) -> DataFrame:
    return Q.check_unique(silver.sales, ["sls_ord_num", "sls_prd_key", "sls_cust_id"])


# --- summaries --------------------------------------------------------------

SUMMARY_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                  "erp_loc_a101", "erp_px_cat_g1v2"]


def row_count_summary(tables: dict[str, DataFrame], layer: str = "silver") -> DataFrame:
    """Row count of each table, named ``<layer>.<table>``; 0 for empty ones."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(f"{layer}.{name}").alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)


def _summary(label: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("issue_count")).select(
        F.lit(label).alias("quality_check"), "issue_count")


def _count_if(label: str, cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).alias(label)


def _unpivot(agg: DataFrame) -> DataFrame:
    labels = agg.columns
    return agg.unpivot([], labels, "quality_check", "issue_count")


def quality_summary(silver: Silver) -> DataFrame:
    """Eleven critical rules as issue counts.

    Row-level rules of one table are counted in a single pass with
    ``count_if``; key-group and reference rules are counted from their
    check's result.
    """
    sales = silver.sales
    customers = silver.customers
    sales_counts = sales.agg(
        _count_if("Invalid Sales Amounts",
                  sales["sls_sales"].isNull() | (sales["sls_sales"] <= 0)
                  | F.coalesce(sales["sls_sales"] != expected_amount("sls_quantity", "sls_price"),
                               F.lit(False))),
        _count_if("Invalid Sales Quantities", Q.below_minimum("sls_quantity", 0, inclusive=False)),
        _count_if("Invalid Sales Prices", Q.below_minimum("sls_price", 0, inclusive=False)),
    )
    issues = customer_code_issues(customers)
    customer_counts = customers.agg(
        _count_if("Invalid CRM Gender Values", issues["gender"]),
        _count_if("Invalid CRM Marital Status Values", issues["marital_status"]),
    )
    demo_counts = silver.demographics.agg(
        _count_if("Future Birth Dates", Q.outside_dates(["bdate"], hi=silver.as_of.date())))
    missing_categories = Q.check_references(silver.product_records.where(F.col("cat_id").isNotNull()),
                                            silver.categories, {"cat_id": "id"})
    parts = [
        _summary("Duplicate Customer IDs", duplicate_customer_ids(silver)),
        _summary("Duplicate Product IDs", duplicate_product_ids(silver)),
        _summary("Orphan Sales Product Keys", orphan_sales_products(silver)),
        _summary("Orphan Sales Customer IDs", orphan_sales_customers(silver)),
        _unpivot(sales_counts),
        _unpivot(demo_counts),
        _unpivot(customer_counts),
        _summary("Missing Product Categories", missing_categories),
    ]
    return reduce(DataFrame.unionAll, parts)


# --- the 49 numbered rules --------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """One numbered check: the table it reads, what it finds and its
    expectation ('zero': no rows expected; 'review': for a person).

    Row-level rules give ``measure``, an aggregate over the rule's silver
    table, so all of one table's rules are counted in a single pass; rules
    over groups or references give ``build``, the DataFrame of findings.
    """
    check_id: str
    table_name: str
    description: str
    expectation: str
    build: Callable[[Silver], DataFrame] | None = None
    measure: Callable[[Silver], Column] | None = None


def _rows_where(predicate: Callable[[Silver], Column]) -> Callable[[Silver], Column]:
    return lambda s: F.count_if(F.coalesce(predicate(s), F.lit(False)))


def _values_of(col: str) -> Callable[[Silver], Column]:
    """Number of distinct values, NULL counting as one."""
    return lambda s: (F.count_distinct(ci(F.col(col)))
                      + F.max(F.col(col).isNull().cast("int")))


def _repeated(table: str, *keys: str, ignore_nulls: bool = False) -> Callable[[Silver], DataFrame]:
    """Repeated keys without their spellings, which a count doesn't need."""
    return lambda s: Q.repeated_keys(s.product_records if table == "crm_prd_info" else s.table(table), keys, ignore_nulls)


_ALL_ROWS = _rows_where(lambda s: F.lit(True))

RULES: list[Rule] = [
    Rule("1.1", "crm_cust_info", "repeated cst_id", "zero", build=duplicate_customer_ids),
    Rule("1.2", "crm_cust_info", "NULL cst_id", "zero",
         measure=_rows_where(lambda s: F.col("cst_id").isNull())),
    Rule("1.3", "crm_cust_info", "untrimmed cst_firstname", "zero",
         measure=_rows_where(lambda s: Q.untrimmed("cst_firstname"))),
    Rule("1.4", "crm_cust_info", "untrimmed cst_lastname", "zero",
         measure=_rows_where(lambda s: Q.untrimmed("cst_lastname"))),
    Rule("1.5", "crm_cust_info", "values of cst_marital_status", "review",
         measure=_values_of("cst_marital_status")),
    Rule("1.6", "crm_cust_info", "non-standard cst_marital_status", "zero",
         measure=_rows_where(lambda s: Q.not_accepted("cst_marital_status", MARITAL_VALUES))),
    Rule("1.7", "crm_cust_info", "values of cst_gndr", "review", measure=_values_of("cst_gndr")),
    Rule("1.8", "crm_cust_info", "non-standard cst_gndr", "zero",
         measure=_rows_where(lambda s: Q.not_accepted("cst_gndr", GENDER_VALUES))),
    Rule("1.9", "crm_cust_info", "shared cst_key", "review", build=_repeated("crm_cust_info", "cst_key", ignore_nulls=True)),
    Rule("1.10", "crm_cust_info", "all rows", "review", measure=_ALL_ROWS),
    Rule("2.1", "crm_prd_info", "repeated prd_id", "zero", build=duplicate_product_ids),
    Rule("2.2", "crm_prd_info", "NULL prd_id", "zero",
         measure=_rows_where(lambda s: F.col("prd_id").isNull())),
    Rule("2.3", "crm_prd_info", "prd_cost NULL or negative", "zero",
         measure=_rows_where(lambda s: Q.below_minimum("prd_cost", 0))),
    Rule("2.4", "crm_prd_info", "values of prd_line", "review", measure=_values_of("prd_line")),
    Rule("2.5", "crm_prd_info", "non-standard prd_line", "zero",
         measure=_rows_where(lambda s: Q.not_accepted("prd_line", PRODUCT_LINE_VALUES))),
    Rule("2.6", "crm_prd_info", "prd_end_dt before prd_start_dt", "zero",
         measure=_rows_where(lambda s: Q.out_of_order([("prd_start_dt", "prd_end_dt")]))),
    Rule("2.7", "crm_prd_info", "NULL prd_start_dt", "review",
         measure=_rows_where(lambda s: F.col("prd_start_dt").isNull())),
    Rule("2.8", "crm_prd_info", "repeated (prd_key, prd_start_dt)", "zero",
         build=_repeated("crm_prd_info", "prd_key", "prd_start_dt")),
    Rule("2.9", "crm_prd_info", "break between consecutive versions", "zero",
         build=product_version_breaks),
    Rule("2.10", "crm_prd_info", "all rows", "review", measure=_ALL_ROWS),
    Rule("3.1", "crm_sales_details", "sls_prd_key matching no product", "zero",
         build=orphan_sales_products),
    Rule("3.2", "crm_sales_details", "sls_cust_id matching no customer", "zero",
         build=orphan_sales_customers),
    Rule("3.3", "crm_sales_details", "NULL order number, product key or customer id", "zero",
         measure=_rows_where(lambda s: ~Q.all_present(["sls_ord_num", "sls_prd_key", "sls_cust_id"]))),
    Rule("3.4", "crm_sales_details", "date before 1900 or after the run clock", "zero",
         measure=_rows_where(lambda s: Q.outside_dates(["sls_order_dt", "sls_ship_dt", "sls_due_dt"],
                                                       lo=EARLIEST_DATE, hi=s.as_of.date()))),
    Rule("3.5", "crm_sales_details", "order date after ship or due date", "zero",
         measure=_rows_where(lambda s: Q.out_of_order([("sls_order_dt", "sls_ship_dt"),
                                                       ("sls_order_dt", "sls_due_dt")]))),
    Rule("3.6", "crm_sales_details", "amount unlike quantity times price", "zero",
         measure=_rows_where(lambda s: F.col("sls_sales").isNull() | (F.col("sls_sales") <= 0)
                             | (F.col("sls_sales") != expected_amount("sls_quantity", "sls_price")))),
    Rule("3.7", "crm_sales_details", "quantity NULL or not positive", "zero",
         measure=_rows_where(lambda s: Q.below_minimum("sls_quantity", 0, inclusive=False))),
    Rule("3.8", "crm_sales_details", "price NULL or not positive", "zero",
         measure=_rows_where(lambda s: Q.below_minimum("sls_price", 0, inclusive=False))),
    Rule("3.9", "crm_sales_details", "repeated (order, product, customer)", "review",
         build=_repeated("crm_sales_details", "sls_ord_num", "sls_prd_key", "sls_cust_id")),
    Rule("3.10", "crm_sales_details", "all rows", "review", measure=_ALL_ROWS),
    Rule("4.1", "erp_cust_az12", "cid matching no customer", "zero", build=orphan_demographics),
    Rule("4.2", "erp_cust_az12", "repeated cid", "zero", build=_repeated("erp_cust_az12", "cid")),
    Rule("4.3", "erp_cust_az12", "bdate after the run clock", "zero",
         measure=_rows_where(lambda s: Q.outside_dates(["bdate"], hi=s.as_of.date()))),
    Rule("4.4", "erp_cust_az12", "bdate before 1924", "review",
         measure=_rows_where(lambda s: Q.outside_dates(["bdate"], lo=EARLIEST_BIRTH))),
    Rule("4.5", "erp_cust_az12", "values of gen", "review", measure=_values_of("gen")),
    Rule("4.6", "erp_cust_az12", "non-standard gen", "zero",
         measure=_rows_where(lambda s: Q.not_accepted("gen", GENDER_VALUES))),
    Rule("4.7", "erp_cust_az12", "all rows", "review", measure=_ALL_ROWS),
    Rule("5.1", "erp_loc_a101", "cid matching no customer", "zero", build=orphan_locations),
    Rule("5.2", "erp_loc_a101", "repeated cid", "zero", build=_repeated("erp_loc_a101", "cid")),
    Rule("5.3", "erp_loc_a101", "cid containing a hyphen", "zero",
         measure=_rows_where(lambda s: F.col("cid").ilike("%-%"))),
    Rule("5.4", "erp_loc_a101", "values of cntry", "review", measure=_values_of("cntry")),
    Rule("5.5", "erp_loc_a101", "blank cntry", "zero",
         measure=_rows_where(lambda s: Q.blank("cntry"))),
    Rule("5.6", "erp_loc_a101", "cntry still a country code", "zero",
         measure=_rows_where(lambda s: ci(F.col("cntry")).isin(list(COUNTRY_CODES)))),
    Rule("5.7", "erp_loc_a101", "all rows", "review", measure=_ALL_ROWS),
    Rule("6.1", "erp_px_cat_g1v2", "repeated id", "zero",
         build=_repeated("erp_px_cat_g1v2", "id")),
    Rule("6.2", "erp_px_cat_g1v2", "NULL id", "zero",
         measure=_rows_where(lambda s: F.col("id").isNull())),
    Rule("6.3", "crm_prd_info", "cat_id matching no category", "zero",
         build=missing_product_categories),
    Rule("6.4", "erp_px_cat_g1v2", "blank cat or subcat", "review",
         measure=_rows_where(lambda s: Q.blank("cat") | Q.blank("subcat"))),
    Rule("6.5", "erp_px_cat_g1v2", "all rows", "review", measure=_ALL_ROWS),
]


def quality_checks(silver: Silver, rules: list[Rule] | None = None) -> DataFrame:
    """All numbered rules with their offending row counts.

    Columns: check_id, table_name, description, expectation, offending_rows
    and passed (True when a 'zero' rule found nothing; NULL for review rules;
    for value listings the count is the number of distinct values).
    Row-level rules of one table are one aggregation over it; each grouped
    or reference rule is one more aggregation.
    """
    rules = rules if rules is not None else RULES
    spark = silver.raw.spark
    parts = []
    for table in dict.fromkeys(r.table_name for r in rules if r.measure is not None):
        measured = [r for r in rules if r.measure is not None and r.table_name == table]
        counts = silver.table(table).agg(
            *[r.measure(silver).cast("long").alias(f"_m{i}") for i, r in enumerate(measured)])
        pairs = F.array(*[F.struct(F.lit(r.check_id).alias("check_id"),
                                   F.col(f"_m{i}").alias("offending_rows"))
                          for i, r in enumerate(measured)])
        parts.append(counts.select(F.inline(pairs)))
    for r in rules:
        if r.build is not None:
            parts.append(r.build(silver).agg(F.count(F.lit(1)).alias("offending_rows"))
                         .select(F.lit(r.check_id).alias("check_id"), "offending_rows"))
    counts = reduce(DataFrame.unionAll, parts)
    catalog = spark.createDataFrame(
        [(i, r.check_id, r.table_name, r.description, r.expectation) for i, r in enumerate(rules)],
        "_order int, check_id string, table_name string, description string, expectation string")
    return (F.broadcast(catalog).join(counts, "check_id", "left")
            .select("check_id", "table_name", "description", "expectation",
                    F.coalesce("offending_rows", F.lit(0)).cast("long").alias("offending_rows"),
                    F.when(F.col("expectation") == "zero", F.col("offending_rows") == 0).alias("passed"),
                    "_order")
            .orderBy("_order").drop("_order"))


def quality_checks_gold(gold: Gold) -> DataFrame:
    """Issue counts of the star schema: repeated and missing keys, unknown references, multiplied sales.

    Repeated or unknown surrogate keys mean a fault of the model; the others show
    what the source data cause.  ``extra_fact_rows`` are fact rows beyond the sales lines.
    """
    fact, keys = gold.fact_sales, {"customer": gold.dim_customers, "product": gold.dim_products}
    parts = [
        _issues(f"repeated_{column}", Q.repeated_keys(dimension, [column], ignore_nulls=True))
        for dimension, column in ((keys["customer"], "customer_key"), (keys["product"], "product_key"),
                                  (keys["customer"], "customer_id"), (keys["product"], "product_number"))]
    parts += [_issues(f"unknown_{name}_key", Q.check_references(
        fact.where(F.col(f"{name}_key").isNotNull()), dimension, {f"{name}_key": f"{name}_key"}))
        for name, dimension in keys.items()]
    counted = fact.agg(F.count_if(F.col("customer_key").isNull()).alias("missing_customer_key"),
                       F.count_if(F.col("product_key").isNull()).alias("missing_product_key"),
                       (F.count(F.lit(1)) - gold.silver.sales.agg(F.count(F.lit(1))).scalar()).alias("extra_fact_rows"))
    parts.append(counted.unpivot([], counted.columns, "check_name", "issue_count"))
    return reduce(DataFrame.unionAll, parts)


def _issues(name: str, found: DataFrame) -> DataFrame:
    return found.agg(F.count(F.lit(1)).alias("issue_count")).select(F.lit(name).alias("check_name"), "issue_count")
