"""Layer loads, audit log, gold views and materialized gold on a small
warehouse; the incremental sales stream across a restart.

All rows are made up for the test.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import loads
from strata.schemas import SOURCE_FILES, TABLES
from strata.sources.extracts import write_extract
from strata.sources.tables import read_raw
from strata.sources.warehouse import Warehouse
from strata.streaming.customer_stream import start_incremental_customer_load
from strata.streaming.product_stream import start_incremental_product_load
from strata.streaming.sales_stream import start_incremental_sales_load
from support import d, ts, write_raw

TABLE_ROWS = {
    "crm_cust_info": [(1, "AW1", "Ann", "Smith ", "M", "F", d("2021-01-01")),
                      (1, "AW1", "Ann", "Old", "M", "F", d("2020-01-01")),
                      (2, "AW2", "Bob", "Jones", "S", "n", d("2022-01-01"))],
    "crm_prd_info": [(10, "AA-BB-X1", "Bike", 5, "R", ts("2023-01-01 00:00:00"), None),
                     (11, "AA-BB-X1", "Bike", 6, "R", ts("2024-01-01 00:00:00"), None)],
    "crm_sales_details": [("SO1", "X1", 1, 20240105, 20240106, 20240107, 12, 2, 6),
                          ("SO2", "X1", 2, 20240205, 20240206, 20240207, 6, 1, 6),
                          ("SO2", "X1", 2, 20240205, 20240206, 20240207, 6, 1, 6)],
    "erp_cust_az12": [("NASAW1", d("1990-01-01"), "F"), ("AW2", d("1991-01-01"), "M")],
    "erp_loc_a101": [("AW-1", "DE"), ("AW-2", "US")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}


@pytest.fixture(scope="module")
def source(spark, scratch):
    return write_raw(spark, scratch / "load_source", TABLE_ROWS)


@pytest.fixture(scope="module")
def extracts(spark, scratch, source):
    out = scratch / "extracts"
    for name in TABLES:
        write_extract(read_raw(spark, source, name), str(out / SOURCE_FILES[name]))
    return str(out)


def fresh_warehouse(spark, scratch) -> Warehouse:
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, str(scratch / f"wh_{tag}"), f"t_{tag}")


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_load_and_rerun(spark, scratch, extracts, source):
    wh = fresh_warehouse(spark, scratch)
    first = {r["table_name"]: r["rows_loaded"] for r in loads.load_bronze(spark, extracts, wh).collect()}
    assert first == {name: len(rows) for name, rows in TABLE_ROWS.items()}
    loads.load_bronze(spark, extracts, wh)
    for name in TABLES:
        assert as_rows(wh.read("bronze", name)) == as_rows(read_raw(spark, source, name))


def test_silver_load_matches_cleansing_and_audit_appends(spark, scratch, extracts, source):
    wh = fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, extracts, wh, run_id="run-1")
    silver = {r["table_name"]: r["rows_inserted"] for r in loads.load_silver(spark, wh, run_id="run-1").collect()}
    assert silver["crm_cust_info"] == 2 and silver["crm_sales_details"] == 3
    assert as_rows(wh.read("silver", "crm_sales_details")) == as_rows(jobs.silver_sales(spark, source))
    assert as_rows(wh.read("silver", "crm_cust_info")) == as_rows(jobs.silver_customers(spark, source))
    log = wh.audit_log()
    assert log.count() == 12 and log.where(F.col("status") != "success").count() == 0
    audit = loads.load_audit_log(spark, extracts, wh)
    assert audit.count() == 24 and audit.select("run_id").distinct().count() == 2
    assert audit.where(F.col("finished_at") < F.col("started_at")).count() == 0


def test_failed_load_is_audited_then_raised(spark, scratch, extracts):
    wh = fresh_warehouse(spark, scratch)
    broken = scratch / f"broken_{uuid.uuid4().hex[:6]}"
    for name in TABLES:
        (broken / SOURCE_FILES[name]).mkdir(parents=True)
        (broken / SOURCE_FILES[name] / "part.csv").write_text("h\n")
    # A made-up customer extract whose id is not a number.
    (broken / SOURCE_FILES["crm_cust_info"] / "part.csv").write_text(
        "cst_id,cst_key,a,b,c,d,e\nnot-a-number,AW1,A,B,M,F,2020-01-01\n")
    with pytest.raises(Exception):
        loads.load_bronze(spark, str(broken), wh)
    failed = wh.audit_log().where(F.col("status") == "failed").collect()
    assert len(failed) == 1 and failed[0]["table_name"] == "crm_cust_info"
    assert failed[0]["error"] and failed[0]["rows_written"] is None


def test_gold_views_read_live_silver(spark, scratch, extracts, source):
    wh = fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, extracts, wh)
    loads.load_silver(spark, wh)
    counts = {r["view_name"]: r["row_count"] for r in loads.publish_gold_views(spark, wh).collect()}
    assert counts == {"dim_customers": 2, "dim_products": 1, "fact_sales": 3}
    view = spark.table(wh.table("gold", "fact_sales"))
    assert as_rows(view) == as_rows(jobs.fact_sales(spark, source))
    # Change silver: the view shows the new contents without being republished.
    extra = wh.read("silver", "crm_sales_details").limit(1)
    extra.write.insertInto(wh.table("silver", "crm_sales_details"))
    assert spark.table(wh.table("gold", "fact_sales")).count() == 4
    loads.publish_gold_views(spark, wh)


def test_quoted_extracts_keep_empty_text(spark, scratch):
    rows = TABLE_ROWS | {"erp_cust_az12": [("AW1", None, ""), ("AW2", None, None), (' a, "b" ', d("1990-01-01"), "F")]}
    source = write_raw(spark, scratch / "quoted_source", rows)
    for name in TABLES:
        write_extract(read_raw(spark, source, name), str(scratch / "quoted" / SOURCE_FILES[name]), quoted=True)
    wh = fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, str(scratch / "quoted"), wh, quoted=True)
    for name in TABLES:
        assert as_rows(wh.read("bronze", name)) == as_rows(read_raw(spark, source, name))


def test_failed_gold_run_keeps_the_earlier_tables(spark, scratch, extracts, monkeypatch):
    wh = fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, extracts, wh)
    loads.load_silver(spark, wh)
    loads.materialize_gold(spark, wh)
    names = ("dim_customers", "dim_products", "fact_sales")
    before = {name: as_rows(wh.read("gold", name)) for name in names}
    spark.sql(f"INSERT INTO {wh.table('silver', 'erp_px_cat_g1v2')} SELECT * FROM {wh.table('silver', 'erp_px_cat_g1v2')}")
    monkeypatch.setattr(loads.G, "build_fact_sales", lambda *_: 1 / 0)
    with pytest.raises(loads.LoadFailed):
        loads.materialize_gold(spark, wh)
    assert {name: as_rows(wh.read("gold", name)) for name in names} == before


def test_materialized_gold_keys_agree(spark, scratch, extracts):
    wh = fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, extracts, wh)
    loads.load_silver(spark, wh)
    for _ in range(2):
        counts = {r["table_name"]: r["row_count"] for r in loads.materialize_gold(spark, wh).collect()}
    assert counts == {"dim_customers": 2, "dim_products": 1, "fact_sales": 3}
    fact = wh.read("gold", "fact_sales")
    dims = wh.read("gold", "dim_customers")
    assert fact.where(F.col("customer_key").isNotNull()).join(dims, "customer_key", "left_anti").count() == 0


def test_refresh_is_repeatable(spark, scratch, extracts):
    wh = fresh_warehouse(spark, scratch)
    first = as_rows(loads.refresh_warehouse(spark, extracts, wh))
    second = as_rows(loads.refresh_warehouse(spark, extracts, wh))
    assert first == second and len(first) == 15


def test_interrupted_publishing_is_finished_by_the_next_run(spark, scratch, extracts, monkeypatch):
    wh = fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, extracts, wh)
    loads.load_silver(spark, wh)
    loads.materialize_gold(spark, wh)
    names = ("dim_customers", "dim_products", "fact_sales")
    wh.read("silver", "crm_sales_details").limit(1).write.insertInto(wh.table("silver", "crm_sales_details"))
    folders = {name: wh.folder_of("gold", name) for name in names}
    # The run stops after the first of its three tables was attached.
    attach, done = Warehouse._attach, []

    def stop_after_one(self, layer, name, folder, ddl):
        if done:
            raise KeyboardInterrupt
        attach(self, layer, name, folder, ddl)
        if layer == "gold" and folder not in folders.values():
            done.append(name)

    monkeypatch.setattr(Warehouse, "_attach", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        loads.materialize_gold(spark, wh)
    monkeypatch.undo()
    Warehouse(spark, wh.root, wh.prefix).create_layers()
    now = {name: wh.folder_of("gold", name) for name in names}
    assert all(now[name] != folders[name] for name in names)
    assert wh.read("gold", "fact_sales").count() == 4
    left = {r["folder"].rsplit("/", 2)[-2] for r in wh.superseded_folders().where("layer = 'gold'").collect()}
    assert left == {f.rsplit("/", 2)[-2] for f in folders.values()}


def test_new_session_finds_the_tables(spark, scratch, extracts, source):
    wh = fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, extracts, wh)
    other = Warehouse(spark, wh.root, f"{wh.prefix}_again")  # a catalog that knows nothing yet
    other.create_layers()
    assert as_rows(other.read("bronze", "erp_loc_a101")) == as_rows(read_raw(spark, source, "erp_loc_a101"))


LINES = [  # Made-up extract lines: good ones first, then one fault each.
    ("crm_cust_info", " 7 ,AW7,  Ann ,\"Smith\",M,,2020-02-29\r", None),
    ("crm_cust_info", ",,,,,,", None),
    ("crm_cust_info", "7,AW7,Ann,Smith,M,F,2023-02-30", "cst_create_date"),
    ("crm_cust_info", "7,AW7,Ann,Smith,M,F,31/12/2023", "cst_create_date"),
    ("crm_cust_info", "7,AW7,Ann,Smith, Jr,M,F,2023-01-01", "expected 7 fields, found 8"),
    ("crm_cust_info", "", "expected 7 fields, found 1"),
    ("crm_prd_info", "9,AA-BB-X,Bike,-5,R, 2023-04-30 00:00:00,", None),
    ("crm_prd_info", "9,AA-BB-X,Bike,3000000000,R,,", "prd_cost"),
    ("crm_prd_info", "9,AA-BB-X,Bike,1,R,2023-04-30,", "prd_start_dt"),
    ("crm_sales_details", "SO1,X,1,20240101,20240101,20240101,1,1x,1", "sls_quantity"),
    ("erp_loc_a101", "AW-1," + "é" * 50, None),
    ("erp_loc_a101", "AW-1," + "é" * 51, "cntry"),
    ("erp_px_cat_g1v2", "A,B,C,0123456789", None),
    ("erp_px_cat_g1v2", "A,B,C,01234567890", "maintenance"),
    ("other", "x", "no bronze table"),
]


def test_bad_lines_go_to_quarantine(spark, scratch):
    wh = fresh_warehouse(spark, scratch)
    rows = [("f.csv", i, table, line) for i, (table, line, _) in enumerate(LINES, 2)] + [("f.csv", 1, "other", "header")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, table_name string, line string")
    for _ in range(2):  # a rerun replaces everything
        bad = {r["line_no"]: r for r in loads.load_bronze_with_quarantine(lines, wh).collect()}
        for i, (table, line, reason) in enumerate(LINES, 2):
            assert (i in bad) == (reason is not None), line
            if reason:
                assert (bad[i]["table_name"], bad[i]["line"]) == (table, line) and reason in bad[i]["reason"]
    assert as_rows(wh.read("bronze", "crm_cust_info")) == [
        (7, "AW7", "  Ann ", '"Smith"', "M", None, d("2020-02-29")), (None,) * 7]
    assert as_rows(wh.read("bronze", "crm_prd_info")) == [(9, "AA-BB-X", "Bike", -5, "R", ts("2023-04-30 00:00:00"), None)]
    audit = {(r["layer"], r["table_name"]): r["rows_written"] for r in wh.audit_log().collect()}
    assert audit[("bronze", "crm_cust_info")] == 2 and audit[("quarantine", "crm_cust_info")] == 4
    assert audit[("quarantine", "erp_cust_az12")] == 0 and wh.audit_log().count() == 26


def test_incremental_sales_stream_resumes(spark, scratch, source):
    run, wh = scratch / f"stream_{uuid.uuid4().hex[:6]}", fresh_warehouse(spark, scratch)

    def load():
        start_incremental_sales_load(spark, str(run / "incoming"), wh, str(run / "checkpoint")).awaitTermination()
        return wh.read("silver", "crm_sales_details")

    sales = read_raw(spark, source, "crm_sales_details")
    waves = [sales.where(F.col("sls_ord_num") == "SO1"), sales.where(F.col("sls_ord_num") == "SO2")]
    for i, wave in enumerate(waves):
        write_extract(wave.coalesce(1), str(run / "incoming" / f"wave={i}"))
        assert load().count() == [1, 3][i]
    # A restart with no new files writes nothing more.
    assert as_rows(load()) == as_rows(jobs.silver_sales(spark, source))


def test_sales_stream_adds_to_loaded_sales(spark, scratch, extracts, source):
    run, wh = scratch / f"stream_{uuid.uuid4().hex[:6]}", fresh_warehouse(spark, scratch)
    loads.load_bronze(spark, extracts, wh)
    loads.load_silver(spark, wh)
    write_extract(read_raw(spark, source, "crm_sales_details"), str(run / "incoming" / "new"))
    start_incremental_sales_load(spark, str(run / "incoming"), wh, str(run / "checkpoint")).awaitTermination()
    assert wh.read("silver", "crm_sales_details").count() == 6


# Made-up records of a few customers: several dates, undated ones, repeats.
ARRIVALS = [(i % 7, f"AW{i % 7}", f" N{i} ", "L", "M", "F", d(f"20{10 + i * 7 % 13}-01-01") if i % 5 else None)
            for i in range(40)] + [(None, "AW", "a", "b", "M", "F", None), (3, "AW3", " N3 ", "L", "M", "F", d("2018-01-01"))]


@pytest.mark.parametrize("order,files", [(1, 5), (-1, 3)])
def test_customer_stream_keeps_the_newest_record(spark, scratch, order, files):
    run, wh = scratch / f"stream_{uuid.uuid4().hex[:6]}", fresh_warehouse(spark, scratch)
    source = write_raw(spark, run / "source", {"crm_cust_info": ARRIVALS})
    schema = read_raw(spark, source, "crm_cust_info").schema
    arrivals, checkpoint = ARRIVALS[::order], str(run / "checkpoint")
    for i in range(files):
        write_extract(spark.createDataFrame(arrivals[i::files], schema).coalesce(1), str(run / "incoming" / str(i)))
        if i % 2 == 0:  # stopped and started again
            start_incremental_customer_load(spark, str(run / "incoming"), wh, checkpoint,
                                            max_files_per_trigger=1).awaitTermination()
    # A new checkpoint replays every file; nothing changes.
    before = as_rows(wh.read("silver", "crm_cust_info"))
    start_incremental_customer_load(spark, str(run / "incoming"), wh, checkpoint + "-again").awaitTermination()
    assert as_rows(wh.read("silver", "crm_cust_info")) == before == as_rows(jobs.silver_customers(spark, source))


def test_product_stream_closes_versions_late(spark, scratch, source):
    run, wh = scratch / f"stream_{uuid.uuid4().hex[:6]}", fresh_warehouse(spark, scratch)
    # Made-up versions of one product, the middle one arriving last.
    versions = [(i, "AA-BB-X1", "Bike", 5, "R", ts(f"20{20 + i}-01-01 00:00:00"), None) for i in (1, 3, 3, 2)]
    source = write_raw(spark, run / "source", {"crm_prd_info": versions})
    schema = read_raw(spark, source, "crm_prd_info").schema
    for i, version in enumerate(versions):
        write_extract(spark.createDataFrame([version], schema).coalesce(1), str(run / "incoming" / str(i)))
        if i % 2:  # stopped and started again
            start_incremental_product_load(spark, str(run / "incoming"), wh, str(run / "checkpoint"),
                                           max_files_per_trigger=1).awaitTermination()
    assert as_rows(wh.read("silver", "crm_prd_info")) == as_rows(jobs.silver_products(spark, source))
