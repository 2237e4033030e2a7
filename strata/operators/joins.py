"""Lookups between tables.

All joins compare text ignoring case and trailing spaces.  No join names an
algorithm: Spark broadcasts a side whose size it knows to be small and
otherwise sort-merge joins, with adaptive execution splitting skewed
partitions.  A caller that has *counted* a side may ask for a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import ci


def _match(df: DataFrame, col: str) -> Column:
    c = df[col]
    return ci(c) if isinstance(df.schema[col].dataType, T.StringType) else c


def enrich(base: DataFrame, lookup: DataFrame, on: Mapping[str, str], columns: Sequence[str],
           broadcast: bool = False) -> DataFrame:
    """Left-join ``lookup`` columns onto ``base``.

    ``on`` maps base to lookup key columns.  Unmatched rows keep NULLs; a
    repeated lookup key multiplies the base row, which is the documented
    behaviour of the source model and is reported by the checks.
    """
    picked = lookup.select(*[_match(lookup, k).alias(f"_lk{i}") for i, k in enumerate(on.values())],
                           *columns)
    if broadcast:
        picked = F.broadcast(picked)
    cond = [_match(base, b) == picked[f"_lk{i}"] for i, b in enumerate(on)]
    return base.join(picked, cond, "left").drop(*[f"_lk{i}" for i in range(len(on))])


def lookup_surrogate_keys(fact: DataFrame, dimension: DataFrame, business_key: str,
                          dimension_key: str, surrogate_key: str, broadcast: bool = False) -> DataFrame:
    """Add ``surrogate_key`` of the dimension rows whose ``dimension_key``
    equals the fact's ``business_key``; unmatched facts keep a NULL key."""
    return enrich(fact, dimension, {business_key: dimension_key}, [surrogate_key], broadcast)


def anti_join(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Child rows whose key matches no parent row; a NULL key never matches."""
    keys = parent.select(*[_match(parent, p).alias(f"_pk{i}") for i, p in enumerate(on.values())])
    cond = [_match(child, c) == keys[f"_pk{i}"] for i, c in enumerate(on)]
    return child.join(keys, cond, "left_anti")
