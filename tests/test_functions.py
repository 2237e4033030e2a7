"""Cleansing rules on single values and single rows."""

from __future__ import annotations

import datetime as _dt

import pytest

from strata.functions import (
    decode_codes,
    derive_unit_price,
    null_future_dates,
    parse_int_date,
    repair_amount,
    split_category,
    split_product_number,
    standardize_values,
    strip_prefix,
    strip_separators,
)
from strata.plans.silver import COUNTRY, ERP_GENDER, MARITAL_STATUS

# (raw sales, quantity, raw price) -> (silver sales, silver price)
AMOUNT_CASES = [
    ((20, 2, 10), (20, 10)),        # clean
    ((None, 2, 10), (20, 10)),      # missing amount
    ((25, 2, 10), (20, 10)),        # price wins a disagreement
    ((20, 2, -10), (20, 10)),       # price re-derived
    ((30, 2, -10), (20, 15)),       # price uses the raw amount
    ((None, 2, -10), (20, None)),   # raw amount NULL
    ((50, 2, None), (50, 25)),      # unknown comparison keeps the amount
    ((50, 2, 0), (0, 25)),          # the two repairs disagree
    ((7, 2, None), (7, 3)),         # truncation
    ((-7, 2, None), (None, -3)),    # truncation toward zero
    ((50, 0, None), (50, None)),    # no division by zero
    ((50, 0, 10), (0, 10)),         # zero quantity zeroes the amount
    ((50, None, 10), (50, 10)),     # unknown comparison keeps the amount
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([c[0] for c in AMOUNT_CASES], "s int, q int, p int")
    out = df.select(repair_amount("s", "q", "p").alias("s"), derive_unit_price("s", "q", "p").alias("p"))
    assert [tuple(r) for r in out.collect()] == [c[1] for c in AMOUNT_CASES]


def test_parse_int_date(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (202402290,), (None,), (-1234567,),
                                (99991231,)], "v int")
    got = [r[0] for r in df.select(parse_int_date("v")).collect()]
    assert got == [_dt.date(2024, 2, 29), None, None, None, None, None, _dt.date(9999, 12, 31)]


def test_parse_int_date_impossible_day(spark):
    df = spark.createDataFrame([(20240231,)], "v int")
    assert df.select(parse_int_date("v", strict=False)).collect()[0][0] is None
    with pytest.raises(Exception):
        df.select(parse_int_date("v", strict=True)).collect()


def test_decode_codes(spark):
    df = spark.createDataFrame([(" m ",), ("S",), ("Married",), (None,), ("x",)], "v string")
    got = [r[0] for r in df.select(decode_codes("v", MARITAL_STATUS)).collect()]
    assert got == ["Married", "Single", "n/a", "n/a", "n/a"]


def test_erp_gender_is_matched_untrimmed(spark):
    values = ["M", "", None, "Female", " M", "f ", "  ", "male"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(standardize_values("v", ERP_GENDER, trim=False)).collect()]
    assert got == ["Male", "n/a", "n/a", "Female", " M", "Female", "n/a", "male"]


def test_country_is_trimmed(spark):
    values = [" US ", "DE", "  ", " France ", "usa", None, "germany", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(standardize_values("v", COUNTRY, trim=True)).collect()]
    assert got == ["United States", "Germany", "n/a", "France", "United States", "n/a", "germany", "n/a"]


def test_split_product_key(spark):
    df = spark.createDataFrame([("AB-CD-XY-100",), ("AB-C",), (None,), ("AC-CL-HB0000200 ",)], "k string")
    got = [tuple(r) for r in df.select(split_category("k"), split_product_number("k")).collect()]
    assert got == [("AB_CD", "XY-100"), ("AB_C", ""), (None, None), ("AC_CL", "HB0000200 ")]


def test_strip_prefix_and_separators(spark):
    df = spark.createDataFrame([("NASAW1",), ("AW1",), ("NASNAS1",), ("nasAW1",), ("A-W-1",), (None,)],
                               "v string")
    got = [tuple(r) for r in df.select(strip_prefix("v", "NAS"), strip_separators("v", "-")).collect()]
    assert [g[0] for g in got] == ["AW1", "AW1", "NAS1", "AW1", "A-W-1", None]
    assert got[4][1] == "AW1"


def test_future_dates(spark):
    df = spark.createDataFrame([(_dt.date(2025, 1, 1),), (_dt.date(2025, 1, 2),), (None,),
                                (_dt.date(1900, 1, 1),)], "d date")
    got = [r[0] for r in df.select(null_future_dates("d")).collect()]
    assert got == [_dt.date(2025, 1, 1), None, None, _dt.date(1900, 1, 1)]


def test_prefer_source(spark):
    from strata.functions import prefer_source

    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), ("N/A ", "M"),
                                (None, "F")], "a string, b string")
    got = [r[0] for r in df.select(prefer_source("a", "b")).collect()]
    assert got == ["Male", "Female", "n/a", "M", "F"]


def test_lookups(spark):
    from strata.operators.joins import anti_join, enrich

    base = spark.createDataFrame([("ab ", 1), ("CD", 2), (None, 3)], "k string, v int")
    lookup = spark.createDataFrame([("AB", "x"), ("ab", "y"), ("ef", "z")], "id string, name string")
    enriched = sorted((r["v"], r["name"]) for r in enrich(base, lookup, {"k": "id"}, ["name"]).collect())
    assert enriched == [(1, "x"), (1, "y"), (2, None), (3, None)]
    orphans = sorted(r["v"] for r in anti_join(base, lookup, {"k": "id"}).collect())
    assert orphans == [2, 3]
