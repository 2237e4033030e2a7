"""Each generic quality operator finds what it should and nothing else."""

from __future__ import annotations

import datetime as _dt

import pytest

from strata.operators import quality as Q


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([
        (1, "AB", "x", 10, _dt.date(2020, 1, 1), _dt.date(2020, 1, 5)),
        (2, "ab ", " y", -1, _dt.date(1899, 1, 1), _dt.date(1898, 1, 1)),
        (3, None, "z ", None, None, _dt.date(2030, 1, 1)),
        (None, "CD", "", 5, _dt.date(2024, 1, 1), None),
    ], "id bigint, code string, name string, amount int, early date, late date")


def count(df):
    return df.count()


def test_unique(rows):
    dup = Q.check_unique(rows, ["code"]).collect()
    assert [(r["code"], r["duplicate_count"]) for r in dup] == [("AB", 2)]
    assert count(Q.check_unique(rows, ["id"])) == 0


def test_not_null(rows):
    assert count(Q.check_not_null(rows, ["id", "code"])) == 2
    assert count(Q.check_not_null(rows, ["name"])) == 0


def test_trimmed(rows):
    assert sorted(r["id"] for r in Q.check_trimmed(rows, ["name"]).collect()) == [2, 3]
    assert count(Q.check_trimmed(rows, ["code"])) == 1


def test_profile_and_accepted(rows):
    values = {r["value"]: r["row_count"] for r in Q.profile_values(rows, "code").collect()}
    assert values == {"AB": 2, None: 1, "CD": 1}
    assert count(Q.check_accepted_values(rows, "code", ["ab", "cd"])) == 1
    assert count(Q.check_accepted_values(rows.where("code IS NOT NULL"), "code", ["ab", "cd"])) == 0


def test_minimum_and_formula(rows):
    assert count(Q.check_minimum(rows, "amount", 0)) == 2
    assert count(Q.check_minimum(rows.where("amount > 0"), "amount", 0)) == 0
    from pyspark.sql import functions as F

    # Row 4 has a positive amount and a NULL expected value: the comparison
    # is unknown, so the row passes.
    found = Q.check_formula(rows, "amount", F.col("id") * 10, "expected").collect()
    assert sorted(r["id"] for r in found) == [2, 3]


def test_dates(rows):
    lo, hi = _dt.date(1900, 1, 1), _dt.date(2025, 1, 1)
    assert sorted(r["id"] for r in Q.check_date_range(rows, ["early", "late"], lo, hi).collect()) == [2, 3]
    assert count(Q.check_date_range(rows.where("id = 1"), ["early", "late"], lo, hi)) == 0
    assert [r["id"] for r in Q.check_ordering(rows, [("early", "late")]).collect()] == [2]


def test_references(spark, rows):
    parent = spark.createDataFrame([("ab",)], "key string")
    orphans = sorted(str(r["code"]) for r in Q.check_references(rows, parent, {"code": "key"}).collect())
    assert orphans == ["CD", "None"]
    distinct = [r["code"] for r in Q.check_references(rows, parent, {"code": "key"}, distinct=True).collect()]
    assert distinct == ["CD"]


def test_patterns_blanks_and_values(rows):
    assert count(Q.check_forbidden_pattern(rows, "code", "%b%")) == 2
    assert count(Q.check_forbidden_pattern(rows, "code", "%-%")) == 0
    assert sorted(r["id"] or 0 for r in Q.check_not_blank(rows, ["code", "name"]).collect()) == [0, 3]
    assert count(Q.check_forbidden_values(rows, "code", ["cd"])) == 1
    assert count(Q.check_forbidden_values(rows, "code", ["zz"])) == 0
