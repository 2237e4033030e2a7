"""Silver customers kept current from a stream of CRM customer extracts.

Each micro-batch is reduced to the newest record per customer, merged with the
silver table and published as its new contents.  Merging keeps the greatest
record by date, then by its columns, which gives the same rows in whatever order
and however often records arrive: a batch repeated after a stop changes nothing,
and an old record that comes late never replaces a newer one.

The whole table is rewritten per batch, one row per customer; collect many
extracts in a batch where customers are many.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.config import AS_OF, new_run_id
from strata.operators.dedup import keep_latest
from strata.plans.loads import ensure_table, load_tables
from strata.plans.silver import tidy_customers
from strata.schemas import SILVER_DDL
from strata.sources.warehouse import Warehouse
from strata.streaming.sales_stream import extract_stream, start

CUSTOMERS = "crm_cust_info"


def newest_customers(rows: DataFrame) -> DataFrame:
    """One cleansed record per customer id: the latest, an undated one only if there is no other."""
    return keep_latest(rows, ["cst_id"], F.col("cst_create_date"))


def start_incremental_customer_load(spark: SparkSession, incoming_dir: str, wh: Warehouse,
                                    checkpoint_dir: str, as_of: _dt.datetime = AS_OF,
                                    max_files_per_trigger: int | None = None,
                                    available_now: bool = True, quoted: bool = False) -> StreamingQuery:
    """Start merging new customer extract files into the silver customer table.

    With ``available_now`` the query processes every file present at start
    and stops; otherwise it keeps watching the folder.
    """
    ensure_table(wh, "silver", CUSTOMERS, SILVER_DDL[CUSTOMERS])

    def merge(rows: DataFrame, batch_id: int) -> None:
        arrived = tidy_customers(rows.where(F.col("cst_id").isNotNull()), as_of)
        load_tables(wh, new_run_id(), "silver", {CUSTOMERS: (
            SILVER_DDL[CUSTOMERS], lambda: newest_customers(wh.read("silver", CUSTOMERS).unionByName(arrived)))})

    return start(extract_stream(spark, incoming_dir, CUSTOMERS, max_files_per_trigger, quoted), checkpoint_dir, merge,
                 available_now)
