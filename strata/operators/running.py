"""Running values over long ordered groups.

A running value is a window over a whole group, which puts a group in one task;
a single large file is such a group.  Here each group is cut into ranges of its
row positions.  The window runs within the ranges, all at once, and each range
starts from what the ranges before it add up to, one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per range: few enough for one task to sort, many enough to leave few ranges.
RANGE_ROWS = 1 << 20


def running_max_before(df: DataFrame, group: str, position: str, value: str, name: str,
                       range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``name``: the greatest ``value`` of a group's rows at smaller positions.

    ``position`` is an integer column without repeats in a group.  NULL where no
    earlier row has a value.  Equal to a window over the whole group for any
    ``range_rows``.
    """
    ranged = df.withColumn("_range", F.floor(F.col(position) / F.lit(range_rows)))
    before = Window.unboundedPreceding, -1
    within = F.max(value).over(Window.partitionBy(group, "_range").orderBy(position).rowsBetween(*before))
    per_range = ranged.groupBy(group, "_range").agg(F.max(value).alias("_top"))
    carried = F.max("_top").over(Window.partitionBy(group).orderBy("_range").rowsBetween(*before))
    starts = per_range.select(F.col(group).alias("_g"), F.col("_range").alias("_r"), carried.alias("_carried"))
    joined = ranged.withColumn("_within", within).join(
        starts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")), "left")
    return joined.select(*df.columns, F.greatest("_within", "_carried").alias(name))
