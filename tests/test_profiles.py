"""Column profiles and kept surrogate keys against plain counts in Python."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest

from strata import jobs
from strata.plans.dimension_keys import add_delivery
from strata.schemas import BRONZE_DDL, TABLES, schema_of
from strata.sources.warehouse import Warehouse
from support import d, write_raw


def plain_profile(values: list, text: bool) -> tuple:
    found = [v for v in values if v is not None]
    shown = [str(v)[:19] if v is not None else None for v in (min(found, default=None), max(found, default=None))]
    if text:
        shown = [min(found, default=None), max(found, default=None)]
        blank = [v for v in found if not v.strip(" ")]
        padded = [v for v in found if v.strip(" ") not in ("", v)]
        extra = (len(blank), len(padded), max(map(len, found), default=None))
    else:
        extra = (None, None, None)
    return (len(values), len(values) - len(found), len(set(found)), *shown, *extra)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "empty"])
def test_profiles_equal_plain_counts(spark, scratch, data_dir, folder):
    source = write_raw(spark, scratch / "no_rows", {}) if folder == "empty" else str(data_dir / folder)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.profile_raw_tables(spark, source).collect()}
    expected = {}
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        for column in schema_of(BRONZE_DDL[name]):
            expected[(name, column.name)] = plain_profile(table[column.name].to_pylist(),
                                                          column.dataType.simpleString() == "string")
    assert got == expected and len(got) == 32


def test_surrogate_keys_stay(spark, scratch):
    # Made-up deliveries: ids and numbers, some delivered before.
    wh = Warehouse(spark, str(scratch / f"keys_{uuid.uuid4().hex[:6]}"), f"keys_{uuid.uuid4().hex[:6]}")

    def deliver(year, ids, products):
        tables = [spark.createDataFrame(rows, schema_of(BRONZE_DDL[name])) for name, rows in (
            ("crm_cust_info", [(i, "AW", "a", "b", "M", "F", d("2020-01-01")) for i in ids]),
            ("crm_prd_info", [(1, p, "n", 1, "M", None, None) for p in products]))]
        keys = add_delivery(wh, *tables, year).collect()
        return {(r["dimension"], r["business_key"]): (r["surrogate_key"], r["first_delivery"]) for r in keys}

    first = deliver(2020, [100, 9, 9, None], ["AA-BB-X2", "AA-BB-x10 ", None, "short"])
    assert first == {("customer", "9"): (1, 2020), ("customer", "100"): (2, 2020),
                     ("product", ""): (1, 2020), ("product", "X10"): (2, 2020), ("product", "X2"): (3, 2020)}
    assert deliver(2021, [100, 9], ["CC-DD-X2"]) == first
    assert deliver(None, [5, 100], ["AA-BB-A1"]) == first | {("customer", "5"): (3, None), ("product", "A1"): (4, None)}
