"""Incremental silver sales load.

New sales extract files landing in a folder are read as a stream, cleansed by
the silver sales rules and appended to the warehouse's silver sales table.  The
checkpoint records which files each micro-batch read.  A batch's rows go to a
folder named after it within the table, so a batch repeated after a stop
replaces its own rows: no row is lost or written twice.  Cleansing is a per-row
projection, so the stream keeps no state and needs no watermark; late rows with
old order dates are appended like any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.config import AS_OF
from strata.plans.loads import ensure_table
from strata.plans.silver import cleanse_sales
from strata.schemas import BRONZE_DDL, SILVER_DDL, schema_of
from strata.sources.extracts import EXTRACT_OPTIONS, QUOTED_OPTIONS
from strata.sources.warehouse import Warehouse

SALES = "crm_sales_details"


def extract_stream(spark: SparkSession, incoming_dir: str, name: str, max_files_per_trigger: int | None = None,
                   quoted: bool = False) -> DataFrame:
    """Stream of raw rows of table ``name`` from the extract files anywhere below ``incoming_dir``."""
    reader = (spark.readStream.schema(schema_of(BRONZE_DDL[name]))
                   .options(**(QUOTED_OPTIONS if quoted else EXTRACT_OPTIONS)).option("mode", "FAILFAST")
                   .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(incoming_dir)


def append_batch(wh: Warehouse, layer: str, name: str, rows: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's rows to a table; a repeated batch replaces its own."""
    rows.write.mode("overwrite").parquet(f"{wh.folder_of(layer, name)}/stream/{batch_id:09d}")
    wh.spark.catalog.refreshTable(wh.table(layer, name))


def start(stream: DataFrame, checkpoint_dir: str, load_batch, available_now: bool) -> StreamingQuery:
    """Run ``load_batch(rows, batch_id)`` per micro-batch: over what is there now, or every minute."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(load_batch)
                  .trigger(**trigger).start())


def start_incremental_sales_load(spark: SparkSession, incoming_dir: str, wh: Warehouse,
                                 checkpoint_dir: str, as_of: _dt.datetime = AS_OF,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True, quoted: bool = False) -> StreamingQuery:
    """Start appending cleansed sales from new extract files to the silver sales table.

    With ``available_now`` the query processes every file present at start
    and stops; otherwise it keeps watching the folder.  A full silver load replaces
    the table, appended rows included; don't run both over the same extracts.
    """
    ensure_table(wh, "silver", SALES, SILVER_DDL[SALES])

    def append(rows: DataFrame, batch_id: int) -> None:
        append_batch(wh, "silver", SALES, cleanse_sales(rows, as_of), batch_id)

    return start(extract_stream(spark, incoming_dir, SALES, max_files_per_trigger, quoted), checkpoint_dir, append,
                 available_now)
