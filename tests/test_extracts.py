"""Raw sales lines are validated and typed; CSV extracts round-trip."""

from __future__ import annotations

import pytest

from strata.sources.extracts import extract_rejects, parse_sales_lines, read_extract, write_extract
from strata.schemas import BRONZE_DDL

# Made-up extract lines covering every kind of damage the source produces.
LINES = [
    (1, "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
    (2, "SO1,AB-1,100,20240101,20240105,20240110,20,2,10"),
    (3, "SO2,AB-2,101,20240101,20240105,20240110,20,2,10\r"),
    (4, "SO3,AB-3,102,20240101,20240105,20240110,20,2x,10"),
    (5, "SO4,AB-4,103,20240101,20240105,20240110,20,2"),
    (6, "SO5,AB-5,104,20240101,20240105,20240110,20,2,10,"),
    (7, "SO6,AB-6, 105 ,20240101,20240105,20240110, 20 ,2,10"),
    (8, "SO7,AB-7,106,20240101,20240105,20240110,,2,10"),
    (9, '"SO8",AB-8,107,20240101,20240105,20240110,20,2,10'),
    (10, "SO9," + "K" * 51 + ",108,20240101,20240105,20240110,20,2,10"),
    (11, "SO10,AB-10,99999999999999999999,20240101,20240105,20240110,20,2,10"),
    (12, "SO11,AB-11,109,20240101,20240105,20240110,20,2,10\r\r"),
    (13, "SO1,AB-1,100,20240101,20240105,20240110,20,2,10"),
    (14, "SO12,,110,,20240105,20240110,+20,-2,10"),
    (15, "SO13,AB-13,111,2024 0101,20240105,20240110,20,2,10"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([("f.csv", n, text) for n, text in LINES],
                                  "file_name string, line_no bigint, line string")
    return {r["line_no"]: r for r in parse_sales_lines(lines).collect()}


def test_header_is_skipped(parsed):
    assert 1 not in parsed and len(parsed) == len(LINES) - 1


@pytest.mark.parametrize("line_no", [2, 3, 7, 8, 9, 13, 14])
def test_loaded(parsed, line_no):
    row = parsed[line_no]
    assert row["status"] == "loaded" and row["reason"] is None


@pytest.mark.parametrize("line_no", [4, 5, 6, 10, 11, 12, 15])
def test_rejected(parsed, line_no):
    row = parsed[line_no]
    assert row["status"] == "rejected" and row["reason"]
    assert all(row[c] is None for c in ("sls_ord_num", "sls_cust_id", "sls_price"))


def test_values(parsed):
    assert tuple(parsed[3])[4:] == ("SO2", "AB-2", 101, 20240101, 20240105, 20240110, 20, 2, 10)
    assert parsed[7]["sls_cust_id"] == 105 and parsed[7]["sls_sales"] == 20
    assert parsed[8]["sls_sales"] is None
    assert parsed[9]["sls_ord_num"] == '"SO8"'
    assert parsed[14]["sls_prd_key"] is None and parsed[14]["sls_order_dt"] is None
    assert parsed[14]["sls_sales"] == 20 and parsed[14]["sls_quantity"] == -2


def test_csv_round_trip(spark, scratch):
    ddl = BRONZE_DDL["erp_loc_a101"]
    rows = [("AW-1", " United States "), ("AW-2", None), ("AW-3", 'quo"te'), ("AW-4", "tab\t")]
    path = str(scratch / "extract_round_trip")
    write_extract(spark.createDataFrame(rows, ddl).coalesce(1), path)
    back = sorted(tuple(r) for r in read_extract(spark, path, ddl).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_bad_integer_fails_the_read(spark, scratch):
    folder = scratch / "bad_extract"
    folder.mkdir()
    (folder / "part.csv").write_text("id,cst_key\r\n1,AW1\r\nx2,AW2\r\n")
    with pytest.raises(Exception):
        read_extract(spark, str(folder), "cst_id bigint, cst_key string").collect()


def test_permissive_read_returns_rejects(spark, scratch):
    folder = scratch / "reject_extract"
    folder.mkdir()
    # Made-up extract rows: one good, one with a non-numeric id.
    (folder / "part.csv").write_text("id,cst_key\n1,AW1\nx2,AW2\n")
    rejects = extract_rejects(spark, str(folder), "cst_id bigint, cst_key string").collect()
    assert [(r["cst_id"], r["_corrupt_record"]) for r in rejects] == [(None, "x2,AW2")]
