"""The bucketed next-row lookup equals a plain lead window, including a
group holding a third of the rows, NULL groups and NULL order values."""

from __future__ import annotations

import datetime as _dt
import random

import pytest

from strata.operators.versions import lead_in_group


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2500):
        key = "HOT" if i % 3 == 0 else (None if i % 101 == 0 else f"k{rng.randint(0, 60)}")
        start = None if i % 71 == 0 else _dt.date(2020, 1, 1) + _dt.timedelta(days=rng.randint(0, 400))
        rows.append((i, key, start))
    return spark.createDataFrame(rows, "id bigint, k string, start date")


def plain(spark, df):
    df.createOrReplaceTempView("versions_input")
    return sorted(tuple(r) for r in spark.sql(
        "SELECT id, k, start, lead(start) OVER (PARTITION BY upper(k) "
        "ORDER BY start ASC NULLS FIRST, id ASC NULLS FIRST) AS nxt FROM versions_input").collect())


@pytest.mark.parametrize("buckets", [1, 3, 16, 64])
def test_matches_lead_window(spark, versions, buckets):
    got = lead_in_group(versions, ["upper(k)"], ["start", "id"], "start", "nxt", buckets)
    assert sorted(tuple(r) for r in got.collect()) == plain(spark, versions)
