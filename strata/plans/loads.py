"""Layer loads: CSV extracts to bronze, bronze to silver, silver to gold.

Every table load is audited -- rows written (observed on the write itself,
without a second scan), status and timing -- and a failure is recorded
before it is raised.  New rows are written beside the old ones and take their
place when the audit row is stored: a stop at any point leaves a table, or the
tables of the star schema together, as before or as after the load.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.config import AS_OF, new_run_id
from strata.plans import gold as G
from strata.plans.silver import CLEANSERS
from strata.schemas import BRONZE_DDL, GOLD_DDL, QUARANTINE_DDL, SILVER_DDL, SOURCE_FILES, TABLES, column_names, schema_of
from strata.sources.extracts import parse_lines, read_extract
from strata.sources.warehouse import Warehouse, utc_now


class LoadFailed(RuntimeError):
    """One or more table loads failed; each failure is in the audit log."""


def write_table(wh: Warehouse, run_id: str, layer: str, name: str, ddl: str,
                build: Callable[[], DataFrame]) -> tuple:
    """Write a table's new rows to a new folder; return the audit row that will publish them.

    A failure gives an audit row with its error and no folder.
    """
    started, folder = utc_now(), f"{wh.new_folder(layer)}/{name}"
    try:
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex}")
        df = build().observe(obs, F.count(F.lit(1)).alias("rows"))
        df.select(*[F.col(c.name).cast(c.dataType) for c in schema_of(ddl)]).write.parquet(folder)
        return (run_id, layer, name, int(obs.get["rows"]), "success", started, utc_now(), None, folder, ddl)
    except Exception as exc:
        return (run_id, layer, name, None, "failed", started, utc_now(), f"{type(exc).__name__}: {exc}", None, None)


def load_tables(wh: Warehouse, run_id: str, layer: str, steps: dict[str, tuple[str, Callable[[], DataFrame]]],
                ) -> dict[str, int]:
    """Load independent tables as concurrent Spark jobs.

    Every step runs even if another fails.  A table is published as soon as its
    load ends, by this thread alone (concurrent writers never share a table
    folder); any failure is raised after the last step.
    """
    counts, failures = {}, []
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        waiting = {pool.submit(write_table, wh, run_id, layer, name, ddl, build)
                   for name, (ddl, build) in steps.items()}
        while waiting:
            ended, waiting = wait(waiting, return_when=FIRST_COMPLETED)
            rows = [future.result() for future in ended]
            wh.publish(rows)
            counts.update({row[2]: row[3] for row in rows})
            failures += [f"{row[2]}: {row[7].split(':')[0]}" for row in rows if row[7]]
    if failures:
        raise LoadFailed(f"{layer} load failed for " + ", ".join(failures))
    return {name: counts[name] for name in steps}


def ensure_table(wh: Warehouse, layer: str, name: str, ddl: str) -> None:
    """Publish an empty table if there is none yet."""
    wh.create_layers()
    if not wh.spark.catalog.tableExists(f"{wh.database(layer)}.{name}"):
        load_tables(wh, new_run_id(), layer, {name: (ddl, lambda: wh.spark.createDataFrame([], schema_of(ddl)))})


def _summary(spark: SparkSession, layer: str, counts: dict[str, int], count_name: str) -> DataFrame:
    rows = [(layer, name, n, "success") for name, n in counts.items()]
    return spark.createDataFrame(
        rows, f"layer string, table_name string, {count_name} bigint, status string")


def load_bronze(spark: SparkSession, extract_dir: str, wh: Warehouse,
                run_id: str | None = None, quoted: bool = False) -> DataFrame:
    """Full refresh of the six bronze tables from the CSV extracts.

    Each extract is read with its declared schema and fails on an
    unparsable row.  The six loads run as concurrent jobs; a failing table
    is audited, the others still load, and the job raises afterwards.
    ``quoted`` extracts keep empty text apart from NULL.  Returns (layer, table_name, rows_loaded, status) per table.
    """
    run_id = run_id or new_run_id()
    wh.create_layers()
    root = extract_dir.rstrip("/")
    steps = {name: (BRONZE_DDL[name],
                    lambda n=name: read_extract(spark, f"{root}/{SOURCE_FILES[n]}", BRONZE_DDL[n], quoted=quoted))
             for name in TABLES}
    counts = load_tables(wh, run_id, "bronze", steps)
    return _summary(spark, "bronze", counts, "rows_loaded")


def load_bronze_with_quarantine(lines: DataFrame, wh: Warehouse, run_id: str | None = None) -> DataFrame:
    """Full refresh of the six bronze tables from raw lines; bad lines are set aside instead of failing the run.

    ``lines`` has ``file_name``, ``line_no``, ``table_name`` and ``line``; line 1 of
    each file is the header.  Every good line is loaded, however many are bad.
    The others replace the bronze table ``quarantine``, which is returned, with a
    reason each; a line for an unknown table is one of them.  Loaded lines are audited
    under layer ``bronze`` and rejected ones under ``quarantine``, per table.

    The lines are split by table in one pass, so no load reads another table's lines.
    """
    run_id = run_id or new_run_id()
    wh.create_layers()
    started = utc_now()
    spark = lines.sparkSession
    split = f"{wh.new_folder('bronze')}/lines"
    known = F.when(F.col("table_name").isin(*TABLES), F.col("table_name")).otherwise(F.lit("unknown"))
    (lines.where(F.col("line_no") > 1).select("file_name", "line_no", "table_name", "line", known.alias("target"))
          .write.partitionBy("target").parquet(split))
    staged = spark.read.schema(schema_of("file_name string, line_no bigint, table_name string, line string, "
                                         "target string")).parquet(split)
    parsed = {name: parse_lines(staged.where(F.col("target") == name).drop("target"), BRONZE_DDL[name])
              for name in TABLES}
    rejected = [rows.where("reason IS NOT NULL").select(*column_names(QUARANTINE_DDL)) for rows in parsed.values()]
    rejected.append(staged.where("target = 'unknown'").withColumn("reason", F.lit("no bronze table of that name"))
                    .select(*column_names(QUARANTINE_DDL)))
    load_tables(wh, run_id, "bronze", {
        **{name: (BRONZE_DDL[name], lambda n=name: parsed[n].where("reason IS NULL")) for name in TABLES},
        "quarantine": (QUARANTINE_DDL, lambda: reduce(DataFrame.unionAll, rejected))})
    quarantine = wh.read("bronze", "quarantine")
    counts = dict.fromkeys(TABLES, 0) | dict(quarantine.groupBy("table_name").count().where(
        F.col("table_name").isin(*TABLES)).collect())
    wh.append_audit([(run_id, "quarantine", name, n, "success", started, utc_now(), None, None, None)
                     for name, n in counts.items()])
    return quarantine


def load_silver(spark: SparkSession, wh: Warehouse, as_of: _dt.datetime = AS_OF,
                run_id: str | None = None) -> DataFrame:
    """Rebuild the six silver tables from bronze with one load timestamp.

    The six steps are independent and run as concurrent jobs: a failing
    table is audited and the others still load; the job raises afterwards.  Returns (layer,
    table_name, rows_inserted, status) per table.
    """
    run_id = run_id or new_run_id()
    wh.create_layers()
    steps = {name: (SILVER_DDL[name],
                    lambda n=name: CLEANSERS[n](wh.read("bronze", n), as_of))
             for name in TABLES}
    counts = load_tables(wh, run_id, "silver", steps)
    return _summary(spark, "silver", counts, "rows_inserted")


def silver_table_names(wh: Warehouse) -> dict[str, str]:
    return {name: wh.table("silver", name) for name in TABLES}


def publish_gold_views(spark: SparkSession, wh: Warehouse, buckets: int | None = None) -> DataFrame:
    """Create or replace the three gold views over the live silver tables.

    Reading a view runs its query against the silver tables as they are at
    that moment; the fact view reads the two dimension views.  Keys are numbered in
    ``buckets``, by default some per shuffle partition of the session.  Returns
    (view_name, row_count) per view.
    """
    wh.create_layers()
    views = {name: wh.table("gold", name) for name in ("dim_customers", "dim_products", "fact_sales")}
    texts = G.gold_view_sql(spark, silver_table_names(wh), views, lambda: wh.new_folder("gold"), buckets)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        wh.publish_view("gold", name, texts[name])
    parts = [spark.table(views[name]).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("view_name"), "row_count")
             for name in views]
    return reduce(DataFrame.unionAll, parts)


def materialize_gold(spark: SparkSession, wh: Warehouse, run_id: str | None = None) -> DataFrame:
    """Write both dimensions and the fact as tables in one run.

    The fact is built from the dimensions as written.  The three are published
    by one append to the audit log after all succeeded, so they always agree with
    each other: a failed or interrupted run leaves the earlier three in place.
    Returns (table_name, row_count) per table.
    """
    run_id = run_id or new_run_id()
    wh.create_layers()
    silver = {name: wh.read("silver", name) for name in TABLES}

    def write(name: str, build: Callable[[], DataFrame]) -> tuple:
        return write_table(wh, run_id, "gold", name, GOLD_DDL[name], build)

    with ThreadPoolExecutor(max_workers=2) as pool:
        dimensions = [pool.submit(write, "dim_customers", lambda: G.build_dim_customers(
                          silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])),
                      pool.submit(write, "dim_products", lambda: G.build_dim_products(
                          silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))]
        rows = [future.result() for future in dimensions]
    if not any(row[7] for row in rows):
        customers, products = (spark.read.schema(schema_of(row[9])).parquet(row[8]) for row in rows)
        rows.append(write("fact_sales", lambda: G.build_fact_sales(silver["crm_sales_details"], products, customers)))
    failed = [row for row in rows if row[7]]
    if failed:
        # Without their folders the written tables stay unpublished.
        wh.publish([(*row[:8], None, None) for row in rows])
        raise LoadFailed("gold load failed for " + ", ".join(row[2] for row in failed))
    wh.publish(rows)
    return spark.createDataFrame([(row[2], row[3]) for row in rows], "table_name string, row_count bigint")


def refresh_warehouse(spark: SparkSession, extract_dir: str, wh: Warehouse,
                      as_of: _dt.datetime = AS_OF, quoted: bool = False) -> DataFrame:
    """End-to-end run: layers, bronze, silver and gold views, one clock.

    Every step replaces what it writes, so after a stop anywhere the run is
    recovered by running it again from the start.  Returns (layer,
    object_name, row_count) for the six bronze and six silver tables and
    the three gold views.
    """
    run_id = new_run_id()
    wh.create_layers()
    load_bronze(spark, extract_dir, wh, run_id, quoted)
    load_silver(spark, wh, as_of, run_id)
    publish_gold_views(spark, wh)
    objects = [(layer, name) for layer in ("bronze", "silver") for name in TABLES]
    objects += [("gold", name) for name in ("dim_customers", "dim_products", "fact_sales")]
    parts = [wh.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), "row_count")
             for layer, name in objects]
    return reduce(DataFrame.unionAll, parts)


def load_audit_log(spark: SparkSession, extract_dir: str, wh: Warehouse,
                   as_of: _dt.datetime = AS_OF, quoted: bool = False) -> DataFrame:
    """Run the bronze and silver loads under one run id and return the audit
    log, which keeps the rows of every earlier run."""
    run_id = new_run_id()
    load_bronze(spark, extract_dir, wh, run_id, quoted)
    load_silver(spark, wh, as_of, run_id)
    return wh.audit_log()
