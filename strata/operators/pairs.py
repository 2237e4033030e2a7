"""Pairs of values that occur in the same group.

A group of n values has about n * n / 2 pairs.  Its sorted values are cut into
blocks, a single one for most groups.  Pairs within a block are made where the block
is; every two blocks of a large group meet in a row of their own, so its pairs are
made in many tasks and none holds more than two blocks at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VALUES = 500


def value_blocks(values: DataFrame, group: str, value: str, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Each group's values in sorted arrays: ``group``, ``block`` (from 0), ``blocks`` (of the group) and ``members``.

    ``values`` has no repeated (group, value) rows and no NULLs in them.
    """
    whole = Window.partitionBy(group)
    placed = values.select(group, value, F.row_number().over(whole.orderBy(value)).alias("_place"),
                           F.count(F.lit(1)).over(whole).alias("_size"))
    return placed.groupBy(group, F.floor((F.col("_place") - 1) / block_values).alias("block"),
                          F.ceil(F.col("_size") / block_values).alias("blocks")).agg(
                              F.sort_array(F.collect_list(value)).alias("members"))


def pairs_in_blocks(blocks: DataFrame, group: str) -> DataFrame:
    """``first`` and ``second`` of every pair of different values of a group, ``first`` being smaller.

    ``blocks`` comes from ``value_blocks``; it is read three times and should be
    stored.  A pair comes once per group that holds it.
    """
    within = blocks.select("members", F.posexplode("members").alias("_at", "first")).select(
        "first", F.explode(F.slice("members", F.col("_at") + 2, F.size("members"))).alias("second"))
    large = blocks.where("blocks > 1")
    later = large.select(group, F.col("block").alias("_later"), F.col("members").alias("_seconds"))
    between = (large.join(later, group).where("block < _later").repartition(group, "block", "_later")
               .select(F.explode("members").alias("first"), "_seconds").select("first", F.explode("_seconds").alias("second")))
    return within.union(between)


def pairs_in_groups(values: DataFrame, group: str, value: str, block_values: int = BLOCK_VALUES) -> DataFrame:
    """``pairs_in_blocks`` of ``values`` that are not in blocks yet."""
    return pairs_in_blocks(value_blocks(values, group, value, block_values), group)
