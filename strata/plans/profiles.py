"""Profiles of raw tables, and how one layer's figures become the next one's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_int_date, repair_amount
from strata.plans.gold import Gold
from strata.schemas import TABLES

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_text(value: Column, kind: str) -> Column:
    return F.date_format(value, TIME_FORMAT) if kind.startswith("timestamp") else value.cast("string")


def _column_measures(name: str, kind: str) -> Column:
    """Everything about a column but its distinct values, as aggregates."""
    value = F.col(f"`{name}`")
    measures = [F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                F.count_if(value.isNull()).alias("nulls"), _as_text(F.min(value), kind).alias("min_value"),
                _as_text(F.max(value), kind).alias("max_value")]
    if kind == "string":
        blank = F.trim(value) == ""
        measures += [F.count_if(blank).alias("blanks"), F.count_if(~blank & (F.trim(value) != value)).alias("padded"),
                     F.max(F.length(value)).alias("max_length")]
    else:
        measures += [F.lit(None).cast(t).alias(c) for c, t in (("blanks", "long"), ("padded", "long"),
                                                               ("max_length", "int"))]
    return F.struct(*measures)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: missing, blank, padded and distinct values, range and text length.

    Distinct values are exact: the values of all columns are reduced to different
    ones together, in one shuffle, instead of copying every row per column.
    """
    kinds = {c.name: c.dataType.simpleString() for c in df.schema}
    measured = df.agg(F.array(*[_column_measures(n, k) for n, k in kinds.items()]).alias("c")).select(F.inline("c"))
    values = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("string").alias("v"))
                                           for n in kinds])).alias("c")).select("c.*")
    distinct = values.where("v IS NOT NULL").distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("d"))
    return measured.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "nulls",
        F.coalesce("d", F.lit(0)).cast("long").alias("distinct_values"), "min_value", "max_value", "blanks", "padded",
        "max_length")


def profile_raw_tables(raw) -> DataFrame:
    """Profiles of all columns of the six raw tables."""
    return reduce(DataFrame.unionAll, [profile_table(getattr(raw, name), name) for name in TABLES])


def reconcile_layers(gold: Gold) -> DataFrame:
    """Order lines and revenue per month in the raw extract, the cleansed table and the star schema.

    Shows the lines whose amount was repaired and the rows and revenue that the
    star schema adds by matching a sale with several dimension rows.  Lines without
    a valid order date form the NULL month.  Raw and cleansed amounts come from one
    pass over the raw lines.
    """
    month = F.trunc(parse_int_date("sls_order_dt"), "month").alias("order_month")
    repaired = repair_amount("sls_sales", "sls_quantity", "sls_price")
    lines = gold.silver.raw.crm_sales_details.select(month, "sls_sales", repaired.alias("repaired"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    before = lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("raw_lines"), total("sls_sales").alias("raw_sales"),
        F.count_if(~F.col("sls_sales").eqNullSafe(F.col("repaired"))).alias("repaired_lines"),
        total("repaired").alias("silver_sales"))
    after = gold.fact_sales.groupBy(F.trunc("order_date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("gold_rows"), total("sales_amount").alias("gold_sales"))
    return before.join(after, before["order_month"].eqNullSafe(after["_month"])).drop("_month").withColumns({
        "extra_rows": F.col("gold_rows") - F.col("raw_lines"),
        "extra_sales": F.col("gold_sales") - F.col("silver_sales")})
