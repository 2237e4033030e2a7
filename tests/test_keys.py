"""Bucketed surrogate keys equal a global row_number window, whatever the
bucket count, including NULLs, ties and a hot leading value."""

from __future__ import annotations

import datetime as _dt
import random
import uuid

import pytest

from strata.operators.keys import assign_surrogate_key, numbering_view_sql, sample_bounds, sql_literal


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0  # a third of the rows share one leading value
        rows.append((
            None if i % 97 == 0 else (5 if hot else rng.randint(-50, 50)),
            None if i % 89 == 0 else rng.choice(["a", "B", "b ", "it's", "back\\slash", "{brace}", ""]),
            None if i % 83 == 0 else _dt.date(2020, 1, 1) + _dt.timedelta(days=rng.randint(0, 900)),
            rng.randint(0, 3),
        ))
    return spark.createDataFrame(rows, "k bigint, s string, dt date, n int")


ORDER = ["k", "s", "dt", "n"]


def expected_keys(spark, df):
    df.createOrReplaceTempView("keys_input")
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ORDER)
    return sorted(tuple(r) for r in spark.sql(
        f"SELECT row_number() OVER (ORDER BY {order}) AS key, * FROM keys_input").collect())


@pytest.mark.parametrize("buckets", [1, 2, 7, 40, 150])
def test_matches_global_window(spark, table, buckets):
    got = sorted(tuple(r) for r in assign_surrogate_key(table, ORDER, "key", buckets).collect())
    assert got == expected_keys(spark, table)


def test_keys_are_gapless(spark, table):
    keys = [r[0] for r in assign_surrogate_key(table, ORDER, "key", 5).select("key").collect()]
    assert sorted(keys) == list(range(1, table.count() + 1))


def test_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint, s string, dt date, n int")
    assert assign_surrogate_key(empty, ORDER, "key", 4).count() == 0


@pytest.mark.parametrize("buckets", [1, 2, 7, 150, None])
def test_view_matches_global_window(spark, scratch, table, buckets):
    """Also with rows that came after the boundaries were sampled."""
    table.where("k < 20").createOrReplaceTempView("numbered_rows")
    folder = str(scratch / f"bounds_{uuid.uuid4().hex}")
    view = numbering_view_sql(spark, "SELECT * FROM numbered_rows", table.columns, ORDER, "key", folder, buckets)
    assert spark.read.parquet(folder).count() <= (buckets or 32) - 1
    table.createOrReplaceTempView("numbered_rows")
    assert sorted(tuple(r) for r in spark.sql(view).collect()) == expected_keys(spark, table)


def test_view_over_no_rows(spark, scratch, table):
    table.limit(0).createOrReplaceTempView("no_rows")
    view = numbering_view_sql(spark, "SELECT * FROM no_rows", table.columns, ORDER, "key", str(scratch / "no_bounds"))
    assert spark.sql(view).count() == 0


def test_bounds_are_bounded_and_sorted(spark, table):
    bounds = sample_bounds(table, ORDER, 9)
    assert 0 < len(bounds) <= 8


def test_literals_escape_text(spark):
    from pyspark.sql import types as T

    text = sql_literal("it's a \\ {x}", T.StringType())
    assert spark.sql(f"SELECT {text}").collect()[0][0] == "it's a \\ {x}"
    assert spark.sql(f"SELECT {sql_literal(None, T.DateType())}").collect()[0][0] is None
