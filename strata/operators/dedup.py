"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Column,
                tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the greatest ``order`` value, NULL losing.

    Rows tied on ``order`` are resolved by ``tiebreak`` columns (ascending,
    default: every other column) so a rerun picks the same row.  The
    ``row_number() == 1`` shape lets Spark apply a partial per-key limit
    before the shuffle, so a key held by millions of rows ships at most one
    row per map task.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(
        order.desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak])
    return (df.withColumn("_row", F.row_number().over(w))
              .where(F.col("_row") == 1)
              .drop("_row"))
