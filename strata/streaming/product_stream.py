"""Silver product versions kept current from a stream of CRM product extracts.

A version ends the day before its product's next version starts, so a late
arrival can change the ends of versions already known.  Each micro-batch is
therefore added to the bronze table of raw versions, and the silver table is
derived from all of them anew and published.  A batch repeated after a stop
replaces its own rows: nothing is lost or entered twice, and neither the order
of arrival nor the split into files matters.

The whole table is derived per batch, which suits a table of products; collect
many extracts in a batch where they are many.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.config import AS_OF, new_run_id
from strata.plans.loads import ensure_table, load_tables
from strata.plans.silver import cleanse_products
from strata.schemas import BRONZE_DDL, SILVER_DDL
from strata.sources.warehouse import Warehouse
from strata.streaming.sales_stream import append_batch, extract_stream, start

PRODUCTS = "crm_prd_info"


def start_incremental_product_load(spark: SparkSession, incoming_dir: str, wh: Warehouse,
                                   checkpoint_dir: str, as_of: _dt.datetime = AS_OF,
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True, quoted: bool = False) -> StreamingQuery:
    """Start adding new product extract files to the bronze and silver product tables.

    With ``available_now`` the query processes every file present at start
    and stops; otherwise it keeps watching the folder.
    """
    ensure_table(wh, "bronze", PRODUCTS, BRONZE_DDL[PRODUCTS])
    ensure_table(wh, "silver", PRODUCTS, SILVER_DDL[PRODUCTS])

    def add(rows: DataFrame, batch_id: int) -> None:
        append_batch(wh, "bronze", PRODUCTS, rows, batch_id)
        load_tables(wh, new_run_id(), "silver", {PRODUCTS: (
            SILVER_DDL[PRODUCTS], lambda: cleanse_products(wh.read("bronze", PRODUCTS), as_of))})

    return start(extract_stream(spark, incoming_dir, PRODUCTS, max_files_per_trigger, quoted), checkpoint_dir, add,
                 available_now)
