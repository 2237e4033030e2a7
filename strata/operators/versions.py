"""Version validity ranges.

Product versions carry an inclusive ``[start, end]`` range; a NULL end
means current.  The source's own end dates are unreliable, so each end is
re-derived as the day before the next version of the same product starts.

Looking at "the next row of the same group" is a ``lead`` window, which
places a whole group in one task.  ``lead_in_group`` removes that limit: it
cuts the rows into ordered buckets on (group, order) at sampled fixed
boundaries -- so a group holding a third of all rows spans many buckets --
runs the window per (bucket, group), and gives each bucket-group's last row
the first value of the same group in the next bucket, through a join with
one row per bucket-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import _bucket_case, _sort_key_sql, default_buckets, sample_bounds


def lead_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                  name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group.

    ``group``, ``order`` and ``value`` are SQL expressions over ``df``'s
    columns.  Rows of a group are taken in ascending ``order`` with NULL
    first; make the order total with tie-breaking columns.  The last row of
    a group gets NULL.  Equal to ``lead(value) OVER (PARTITION BY group
    ORDER BY order)`` for any bucket count; one bucket is that plain window.
    """
    buckets = buckets or default_buckets(df)
    keys = [f"_gk{i}" for i in range(len(group))]
    nulls = [f"_gn{i}" for i in range(len(group))]
    staged = df.select(
        "*",
        *[F.coalesce(F.expr(g).cast("string"), F.lit("")).alias(k) for g, k in zip(group, keys)],
        *[F.expr(g).isNull().alias(n) for g, n in zip(group, nulls)])
    part = ["_bucket", *keys, *nulls]
    sort = [*nulls, *keys, *order]
    bounds = sample_bounds(staged, sort, buckets) if buckets > 1 else []
    staged = staged.withColumn("_bucket", F.expr(
        _bucket_case(_sort_key_sql(sort), bounds, 0, len(bounds))))
    w = Window.partitionBy(*part).orderBy(*[F.expr(o).asc_nulls_first() for o in order])
    ranked = staged.select("*", F.lead(F.expr(value)).over(w).alias("_next"),
                           F.lead(F.lit(True)).over(w).isNull().alias("_last"),
                           F.row_number().over(w).alias("_position"))
    if not bounds:
        return ranked.select(*df.columns, F.col("_next").alias(name))
    heads = ranked.where(F.col("_position") == 1).select(
        (F.col("_bucket") - 1).alias("_head_bucket"),
        *[F.col(c).alias(f"_head{c}") for c in keys + nulls],
        F.expr(value).alias("_head_value"))
    cond = [ranked["_bucket"] == heads["_head_bucket"]] + [
        ranked[c] == heads[f"_head{c}"] for c in keys + nulls]
    joined = ranked.join(heads, cond, "left")
    return joined.select(*df.columns, F.when(F.col("_last"), F.col("_head_value"))
                         .otherwise(F.col("_next")).alias(name))


def close_validity(df: DataFrame, group: Sequence[str], start: str, tiebreak: Sequence[str],
                   name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the next version's start date minus one day (NULL for the
    last version of a group)."""
    out = lead_in_group(df, group, [start, *tiebreak], start, "_next_start", buckets)
    return out.withColumn(name, F.date_sub(F.to_date("_next_start"), 1)).drop("_next_start")


def version_breaks(df: DataFrame, group: Sequence[str], start: str, end: str,
                   tiebreak: Sequence[str] = (), next_name: str = "next_start_dt",
                   buckets: int | None = None) -> DataFrame:
    """Versions whose end is not the day before the next version's start.

    Rows without a next version or without an end pass.
    """
    chained = lead_in_group(df, group, [start, *tiebreak], start, next_name, buckets)
    return chained.where(F.col(next_name).isNotNull() & F.col(end).isNotNull()
                         & (F.col(end) != F.date_sub(F.col(next_name), 1)))
