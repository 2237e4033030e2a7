"""Running values by range and pairs by tile equal their plain definitions, whatever the pieces."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from strata.operators.pairs import pairs_in_groups
from strata.operators.running import running_max_before


@pytest.mark.parametrize("range_rows", [1, 16, 70, 5000])
def test_running_max_equals_a_whole_window(spark, range_rows):
    draw = random.Random(4)
    rows = [(g, n, draw.choice([None, draw.randrange(n // 9 + 2)])) for g in ("a", "b", None) for n in range(1, 1000, 3)]
    expected, top = [], {}
    for g, n, v in rows:
        expected.append((g, n, v, top.get(g)))
        if v is not None:
            top[g] = max(v, top.get(g, v))
    df = running_max_before(spark.createDataFrame(rows, "g string, n long, v int"), "g", "n", "v", "before", range_rows)
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("block", [1, 4, 30, 500])
def test_pairs_equal_a_self_join(spark, block):
    draw = random.Random(5)
    groups = {g: draw.sample("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP", k=draw.choice([1, 2, 5, 42])) for g in range(20)}
    expected = collections.Counter(p for v in groups.values() for p in itertools.combinations(sorted(v), 2))
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g long, v string")
    got = pairs_in_groups(rows, "g", "v", block).groupBy("first", "second").count().collect()
    assert {(r[0], r[1]): r[2] for r in got} == expected
