"""Surrogate keys that stay the same from load to load.

The gold dimensions number their rows anew each time, so a stored fact or a saved
report can't rely on them.  The table of keys kept here gives every customer and
product a number at its first delivery and never changes it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import new_run_id
from strata.functions import ci, split_product_number
from strata.operators.keys import assign_surrogate_key
from strata.plans.loads import ensure_table, load_tables
from strata.sources.warehouse import Warehouse

KEYS = "dimension_keys"
KEYS_DDL = "dimension string, business_key string, surrogate_key bigint, first_delivery int"


def business_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """The different customers (ids) and products (numbers without case or trailing spaces) of a delivery.

    ``sorting`` holds the id of a customer, whose digits don't sort as text.
    """
    ids = customers.where("cst_id IS NOT NULL").select(
        F.lit("customer").alias("dimension"), F.col("cst_id").cast("string").alias("business_key"),
        F.col("cst_id").alias("sorting"))
    numbers = products.where("prd_key IS NOT NULL").select(
        F.lit("product"), ci(split_product_number("prd_key")), F.lit(None).cast("long"))
    return ids.union(numbers).distinct()


def add_delivery(wh: Warehouse, customers: DataFrame, products: DataFrame, delivery: int | None) -> DataFrame:
    """Give the customers and products not seen before the next free keys; return the table of all keys.

    ``customers`` and ``products`` are raw CRM records.  New customers are numbered by
    id, new products by number, from 1 without gaps.  Keys given before stay, so a
    delivery that is loaded again changes nothing.  The table is replaced whole: a stop
    leaves the keys as before or as after the delivery.
    """
    ensure_table(wh, "gold", KEYS, KEYS_DDL)
    known = wh.read("gold", KEYS)
    new = business_keys(customers, products).join(known, ["dimension", "business_key"], "left_anti")
    placed = assign_surrogate_key(new, ["dimension", "sorting", "business_key"], "place")
    # One row per dimension: where its new rows begin, and its last key so far.
    first = placed.groupBy("dimension").agg(F.min("place").alias("first"))
    last = known.groupBy("dimension").agg(F.max("surrogate_key").alias("last"))
    starts = first.join(last, "dimension", "left").select(
        "dimension", (F.coalesce("last", F.lit(0)) - F.col("first") + 1).alias("shift"))
    keyed = placed.join(F.broadcast(starts), "dimension").select(
        "dimension", "business_key", (F.col("place") + F.col("shift")).alias("surrogate_key"),
        F.lit(delivery).cast("int").alias("first_delivery"))
    load_tables(wh, new_run_id(), "gold", {KEYS: (KEYS_DDL, lambda: known.unionByName(keyed))})
    return wh.read("gold", KEYS)
