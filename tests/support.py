"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as _dt
import math
from pathlib import Path

import duckdb

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
              "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines", "crm_sales_arrivals"]


def duck_over(folder: Path) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each raw table registered as a view."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"{label}: row {i} differs:\n  got      {a}\n  expected {e}"


def write_raw(spark, folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write small raw tables (bronze schemas) as Parquet under ``folder``.

    Tables not given are written empty, so every job finds all six.
    """
    from strata.schemas import BRONZE_DDL, schema_of

    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in BRONZE_DDL.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema_of(ddl)).coalesce(1).write.mode("overwrite").parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def ts(text: str):
    """A zone-less timestamp from ISO text."""
    return _dt.datetime.fromisoformat(text)


def d(text: str):
    return _dt.date.fromisoformat(text)
