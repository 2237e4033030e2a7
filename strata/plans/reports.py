"""Reports over the gold star schema and the cleansed sales lines.

Aggregations are declared with built-in functions so Spark aggregates
partially on each task before shuffling: a customer holding a tenth of all
sales lines becomes one partial row per task.  Distinct counts are planned
by Spark as two-level aggregations keyed on (group, value), which spreads a
hot group over many tasks.  Global running totals and shares are computed
over the already aggregated table (one row per month or category).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import AS_OF
from strata.functions import ci, parse_int_date
from strata.operators.keys import assign_surrogate_key
from strata.operators.pairs import pairs_in_blocks, value_blocks
from strata.operators.running import running_max_before
from strata.plans.gold import Gold
from strata.plans.silver import Silver
from strata.sources.materialize import materialize


def _month(col: str):
    return F.trunc(F.col(col), "month")


def _dealt(lines: DataFrame, *columns: str) -> DataFrame:
    """``lines`` dealt to tasks by ``columns``, which together are nearly unique, before their values are counted.

    Counting distinct values of two columns copies each line three times, and hardly any
    copies combine, so a task holds them all.  Files are compact: the lines of one part of a
    large file would fill gigabytes.  The shuffle's partitions are of bounded size.
    """
    return lines.repartition(*columns)


def sales_trend_monthly(gold: Gold) -> DataFrame:
    """Revenue, customers, quantity and lines per calendar month."""
    fact = gold.fact_sales.where(F.col("order_date").isNotNull())
    return (fact.groupBy(_month("order_date").alias("order_month"))
                .agg(F.sum("sales_amount").alias("total_sales"),
                     F.countDistinct("customer_key").alias("total_customers"),
                     F.sum("quantity").alias("total_quantity"),
                     F.count(F.lit(1)).alias("order_lines")))


def cumulative_sales_by_month(gold: Gold) -> DataFrame:
    """Monthly revenue with its running total in month order.

    The running sum is a window over the monthly aggregate, whose size is
    the number of months, not the number of sales.
    """
    monthly = (gold.fact_sales.where(F.col("order_date").isNotNull())
               .groupBy(_month("order_date").alias("order_month"))
               .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monthly_sales")))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_sales", F.sum("monthly_sales").over(running))


def customer_report(gold: Gold) -> DataFrame:
    """Orders, revenue, quantity, products and order span per customer.

    All dimension rows of one customer id carry its one customer number, so
    both are grouping keys and no string aggregate is needed.
    """
    joined = _dealt(gold.fact_detail.where(F.col("customer_key").isNotNull()), "order_number", "product_key", "customer_key")
    return (joined.groupBy("customer_id", "customer_number")
                  .agg(F.countDistinct("order_number").alias("orders"),
                       F.sum("sales_amount").alias("total_sales"),
                       F.sum("quantity").alias("total_quantity"),
                       F.countDistinct("product_key").alias("products"),
                       F.min("order_date").alias("first_order_date"),
                       F.max("order_date").alias("last_order_date")))


def _spelled(per_group: DataFrame, spellings: DataFrame, column: str, columns: list[str]) -> DataFrame:
    """Attach the shown spelling of each aggregated text group (NULL stays NULL)."""
    return (per_group.join(spellings, per_group["_group"].eqNullSafe(spellings["_match"]), "left")
                     .select(*[F.col(c) for c in columns]))


def product_performance(gold: Gold) -> DataFrame:
    """Orders, customers, revenue, quantity, price and sale span per product
    number; a number with two current versions combines both."""
    joined = _dealt(gold.fact_detail.where(F.col("product_key").isNotNull()), "order_number", "product_key", "customer_key")
    per_product = (joined.groupBy(ci(F.col("product_number")).alias("_group"))
                         .agg(F.countDistinct("order_number").alias("orders"),
                              F.countDistinct("customer_key").alias("customers"),
                              F.sum("sales_amount").alias("total_sales"),
                              F.sum("quantity").alias("total_quantity"),
                              F.avg("price").alias("avg_price"),
                              F.min("order_date").alias("first_sale_date"),
                              F.max("order_date").alias("last_sale_date")))
    return _spelled(per_product, gold.spelling("products", "product_number"), "product_number",
                    ["product_number", "orders", "customers", "total_sales", "total_quantity",
                     "avg_price", "first_sale_date", "last_sale_date"])


def sales_by_country(gold: Gold) -> DataFrame:
    """Revenue, customers and lines per customer country (NULL: unknown)."""
    per_country = (gold.fact_detail.groupBy(ci(F.col("country")).alias("_group"))
                       .agg(F.sum("sales_amount").alias("total_sales"),
                            F.countDistinct("customer_key").alias("customers"),
                            F.count(F.lit(1)).alias("order_lines")))
    return _spelled(per_country, gold.spelling("customers", "country"), "country",
                    ["country", "total_sales", "customers", "order_lines"])


def sales_by_category(gold: Gold) -> DataFrame:
    """Revenue and its share per product category (NULL: unknown)."""
    per_category = (gold.fact_detail.groupBy(ci(F.col("category")).alias("_group"))
                        .agg(F.sum("sales_amount").alias("total_sales"),
                             F.count(F.lit(1)).alias("order_lines")))
    named = _spelled(per_category, gold.spelling("products", "category"), "category",
                     ["category", "total_sales", "order_lines"])
    grand = F.sum("total_sales").over(Window.partitionBy())
    return named.withColumn(
        "share_of_sales",
        F.when(grand != 0, F.col("total_sales").cast("double") / grand.cast("double")))


def sales_by_product_line(gold: Gold) -> DataFrame:
    """Revenue, quantity and lines per product line and subcategory of the
    matched product (NULL: no product or no category)."""
    return (gold.fact_detail.groupBy("product_line", "subcategory")
                .agg(F.sum("sales_amount").alias("total_sales"),
                     F.sum("quantity").alias("total_quantity"),
                     F.count(F.lit(1)).alias("order_lines")))


def age_in_years(birthdate: str, as_of: _dt.datetime = AS_OF):
    """Whole years from ``birthdate`` to the run clock's date."""
    b, today = F.col(birthdate), as_of.date()
    before_birthday = (F.month(b) > today.month) | (
        (F.month(b) == today.month) & (F.dayofmonth(b) > today.day))
    return F.lit(today.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def customer_age_bands(gold: Gold) -> DataFrame:
    """Revenue, customers and lines per ten-year age band of the matched
    customer at the run clock ('30-39'); no customer or no birth date: NULL."""
    age = age_in_years("birthdate", gold.silver.as_of)
    low = (F.floor(age / 10) * 10).cast("int")
    band = F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))
    return (gold.fact_detail.groupBy(band.alias("age_band"))
                .agg(F.countDistinct("customer_id").alias("customers"),
                     F.sum("sales_amount").alias("total_sales"),
                     F.count(F.lit(1)).alias("order_lines")))


def top_products_by_revenue(gold: Gold, n: int = 10) -> DataFrame:
    """The ``n`` product numbers with the highest revenue, ranked 1..n.

    Ties go to the smaller product number.  ``orderBy().limit()`` keeps a
    bounded top-n per task and merges them.
    """
    per_product = (gold.fact_detail.where(F.col("product_key").isNotNull())
                   .groupBy(ci(F.col("product_number")).alias("_group"))
                   .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("total_sales")))
    named = _spelled(per_product, gold.spelling("products", "product_number"), "product_number",
                     ["product_number", "total_sales"])
    top = named.orderBy(F.col("total_sales").desc(), F.col("product_number").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(),
                                              F.col("product_number").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_number", "total_sales")


def order_totals(silver: Silver) -> DataFrame:
    """One row per order number: lines, amount, quantity, products, date and
    customers.

    Within an order, the highest rank of a product or customer is their number.  So
    each line is shuffled once and sorted, which can spill, instead of being copied for
    each count into a hash table.
    """
    def rank(value):
        within = Window.partitionBy("sls_ord_num").orderBy(value.asc_nulls_last())
        return F.when(value.isNotNull(), F.dense_rank().over(within))

    ranked = silver.sales.withColumns({"_product": rank(ci(F.col("sls_prd_key"))), "_customer": rank(F.col("sls_cust_id"))})
    return (ranked.groupBy("sls_ord_num")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum("sls_sales").alias("total_sales"),
                       F.sum("sls_quantity").alias("total_quantity"),
                       F.coalesce(F.max("_product"), F.lit(0)).cast("long").alias("products"),
                       F.min("sls_order_dt").alias("order_date"),
                       F.coalesce(F.max("_customer"), F.lit(0)).cast("long").alias("customers"))
                  .withColumnRenamed("sls_ord_num", "order_number"))


def approx_customers_by_month(silver: Silver, relative_error: float = 0.01) -> DataFrame:
    """Lines and estimated distinct customers per order month.

    HyperLogLog++ sketches merge across tasks in fixed memory; a relative
    standard deviation of 1% keeps estimates well within 5%.
    """
    sales = silver.sales.where(F.col("sls_order_dt").isNotNull())
    return (sales.groupBy(_month("sls_order_dt").alias("order_month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.approx_count_distinct("sls_cust_id", relative_error).alias("approx_customers")))


def shipping_lead_times(silver: Silver) -> DataFrame:
    """Days from order to shipment per order month."""
    sales = silver.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (sales.groupBy(_month("sls_order_dt").alias("order_month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.avg(days).alias("avg_days"),
                      F.min(days).alias("min_days"),
                      F.max(days).alias("max_days")))


def sales_at_product_version(silver: Silver) -> DataFrame:
    """Each sale with the product version valid on its order date.

    An equi-join on the product number with the validity range as a join
    filter: versions per number are few, so no range-join machinery is
    needed.  Sales without a valid version keep one row with NULL columns.
    """
    sales = silver.sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales")
    versions = silver.products.select(ci(F.col("prd_key")).alias("_match"), "prd_id", "cat_id",
                                      "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")
    cond = ((ci(sales["sls_prd_key"]) == versions["_match"])
            & (versions["prd_start_dt"] <= sales["sls_order_dt"])
            & (versions["prd_end_dt"].isNull() | (versions["prd_end_dt"] >= sales["sls_order_dt"])))
    return sales.join(versions, cond, "left").select(
        F.col("sls_ord_num").alias("order_number"), "sls_prd_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        "prd_id", "cat_id", "prd_cost", "prd_line")


def fact_fanout_audit(gold: Gold) -> DataFrame:
    """Sales lines the fact multiplies through repeated dimension matches.

    Only dimension keys held by several rows can multiply.  They are stored and
    counted, and sent to the sales where they are few, so that just the multiplied
    lines are shuffled.
    """
    def repeated(dimension: DataFrame, key, name: str, matches: str) -> DataFrame:
        keys, rows = materialize(dimension.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(matches)).where(f"{matches} > 1"))
        return F.broadcast(keys) if rows <= gold.broadcast_rows else keys

    sales = gold.silver.sales
    gold.build_dimensions()
    product_matches = repeated(gold.dim_products, ci(F.col("product_number")), "_pkey", "_pm")
    customer_matches = repeated(gold.dim_customers, F.col("customer_id"), "_ckey", "_cm")
    joined = (sales.join(product_matches, ci(sales["sls_prd_key"]) == product_matches["_pkey"], "left")
                   .join(customer_matches, sales["sls_cust_id"] == customer_matches["_ckey"], "left"))
    factor = F.coalesce(F.col("_pm"), F.lit(1)) * F.coalesce(F.col("_cm"), F.lit(1))
    multiplied = joined.where(F.col("_pm").isNotNull() | F.col("_cm").isNotNull()).withColumn(
        "_m", factor.cast("long"))
    return (multiplied.groupBy(F.col("sls_ord_num").alias("order_number"),
                               F.col("sls_prd_key").alias("product_number"),
                               F.col("sls_cust_id").alias("customer_id"))
                      .agg(F.count(F.lit(1)).alias("silver_rows"),
                           F.sum("_m").alias("fact_rows")))


def fact_key_coverage(gold: Gold) -> DataFrame:
    """Fact rows without a product or customer key, and the share without a product."""
    fact = gold.fact_sales
    counts = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("product_key").isNull()).alias("missing_product_key"),
        F.count_if(F.col("customer_key").isNull()).alias("missing_customer_key"),
        F.count_if(F.col("product_key").isNull() & F.col("customer_key").isNull()).alias("missing_both"))
    return counts.withColumn(
        "missing_product_share",
        F.when(F.col("fact_rows") > 0,
               F.col("missing_product_key").cast("double") / F.col("fact_rows").cast("double"))
         .otherwise(F.lit(0.0)))


def late_sales_lines(arrivals: DataFrame) -> DataFrame:
    """Order lines that arrive in their extract after lines with a later order date.

    ``arrivals`` are order lines with ``file_name`` and ``line_no``.  Lines without a
    valid order date are never late and make no other line late.
    """
    dated = arrivals.select("file_name", "line_no", "sls_ord_num", "sls_prd_key",
                            parse_int_date("sls_order_dt").alias("order_date")).where("order_date IS NOT NULL")
    compared = running_max_before(dated, "file_name", "line_no", "order_date", "latest_before")
    return compared.where("order_date < latest_before").withColumn(
        "days_late", F.datediff("latest_before", "order_date"))


def customer_retention(silver: Silver) -> DataFrame:
    """Per month of first order and month after it: the customers who ordered again, and what they spent.

    A customer's months are summed up first, so later steps handle a row per customer and month.
    """
    sales = silver.sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    monthly = sales.groupBy("sls_cust_id", _month("sls_order_dt").alias("month")).agg(F.sum("sls_sales").alias("sales"))
    cohort = F.min("month").over(Window.partitionBy("sls_cust_id")).alias("cohort_month")
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = (monthly.select("month", "sales", cohort).groupBy("cohort_month", since)
                     .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("total_sales")))
    # Every customer of a cohort ordered in its first month.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers").cast("double") / F.col("cohort_size")).alias("retention"), "total_sales")


def products_bought_together(silver: Silver) -> DataFrame:
    """Every pair of products that share an order: how many orders, and how much more often than chance.

    ``lift`` compares the orders that hold both with what independent buying would give.
    """
    held = (silver.sales.where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
                  .select(ci("sls_ord_num").alias("order"), ci("sls_prd_key").alias("product"))
                  # Repeats are dropped and products gathered where the order's lines are: one shuffle.
                  .repartition("order").distinct())
    orders, _ = materialize(value_blocks(held, "order", "product"))
    total = orders.where("block = 0").count()
    alone = orders.select(F.explode("members").alias("product")).groupBy("product").count()
    together = pairs_in_blocks(orders, "order").groupBy(
        F.col("first").alias("product_a"), F.col("second").alias("product_b")).agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        orders = alone.select(F.col("product").alias(f"product_{side}"), F.col("count").alias(f"orders_{side}"))
        together = together.join(orders, f"product_{side}")
    lift = (F.col("orders").cast("double") * total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def _cost_periods(products: DataFrame) -> DataFrame:
    """From when until when each unit cost of a product applies, whatever its category.

    Of versions that start together the highest id counts, then the highest cost; one
    without a start applies before all others.
    """
    start = F.coalesce("prd_start_dt", F.lit("0001-01-01").cast("date")).alias("from_date")
    versions = (products.where("prd_key IS NOT NULL").groupBy(ci("prd_key").alias("_product"), start)
                        .agg(F.max(F.struct("prd_id", "prd_cost")).getField("prd_cost").alias("unit_cost")))
    following = F.lead("from_date").over(Window.partitionBy("_product").orderBy("from_date"))
    return versions.withColumn("until_date", following)


def product_margins(silver: Silver) -> DataFrame:
    """Revenue, cost and margin per product and year, at the unit cost in force on the order date.

    Lines are summed up per product and day before they meet the costs, so a
    product with very many sales brings few rows into the join.  Lines without an
    amount, a quantity or a known cost are counted apart.
    """
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (silver.sales.where("sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL")
                   .groupBy(ci("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
                   .agg(F.sum(F.when(complete, F.col("sls_sales"))).alias("sales"),
                        F.sum(F.when(complete, F.col("sls_quantity"))).alias("quantity"),
                        F.count_if(complete).alias("complete"), F.count(F.lit(1)).alias("lines")))
    costs = _cost_periods(silver.product_records)
    applies = ((daily["product_number"] == costs["_product"]) & (daily["day"] >= costs["from_date"])
               & (costs["until_date"].isNull() | (daily["day"] < costs["until_date"])))
    costed = F.col("unit_cost").isNotNull()
    yearly = (daily.join(costs, applies, "left").groupBy("product_number", F.year("day").alias("order_year"))
                   .agg(F.sum(F.when(costed, F.col("sales"))).alias("total_sales"),
                        F.sum(F.when(costed, F.col("quantity") * F.col("unit_cost"))).alias("total_cost"),
                        F.sum(F.col("lines") - F.when(costed, F.col("complete")).otherwise(0)).alias("uncosted_lines")))
    margin = F.col("total_sales") - F.col("total_cost")
    share = F.when(F.col("total_sales") != 0, margin.cast("double") / F.col("total_sales"))
    return yearly.select("product_number", "order_year", "total_sales", "total_cost", margin.alias("margin"),
                         share.alias("margin_share"), "uncosted_lines")


def _fifths(df: DataFrame, rows: int, columns: dict[str, str]) -> DataFrame:
    """Add a score from 1 to 5 for each of ``columns`` (score name to a whole-number expression).

    The score is one more than the whole fifths of all ``rows`` that lie strictly below
    a value, NULL being lowest.  A value has k rows below it if it exceeds the k-th
    smallest, so four values per column decide all its scores.  They are found by
    numbering the values of all columns in order, column after column.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("measure"), F.expr(e).cast("long").alias("value"))
                                          for i, e in enumerate(columns.values())])))
    places = [-(-rows * part // 5) for part in range(1, 5)]
    wanted = [i * rows + place for i in range(len(columns)) for place in places]
    ranked = assign_surrogate_key(values, ["measure", "value"], "place").where(F.col("place").isin(wanted))
    limits = {row["place"]: row["value"] for row in ranked.collect()}
    scores = {}
    for i, (name, expression) in enumerate(columns.items()):
        score, value = F.lit(1), F.expr(expression)
        for place in places:
            limit = limits.get(i * rows + place)
            score += F.when(value.isNotNull() if limit is None else value > limit, 1).otherwise(0)
        scores[name] = score.cast("int")
    return df.withColumns(scores)


def customer_value_scores(silver: Silver) -> DataFrame:
    """Every buying customer, scored from 1 to 5 on recency, order frequency and revenue.

    Equal values get equal scores; no order date is older than any.
    """
    customers, rows = materialize(silver.sales.where("sls_cust_id IS NOT NULL").groupBy(
        F.col("sls_cust_id").alias("customer_id")).agg(
            F.max("sls_order_dt").alias("last_order_date"), F.count_distinct(ci("sls_ord_num")).alias("orders"),
            F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("total_sales")))
    return _fifths(customers, rows, {"recency_score": "unix_date(last_order_date)", "frequency_score": "orders",
                                     "revenue_score": "total_sales"})
