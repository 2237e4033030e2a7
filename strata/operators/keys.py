"""Gapless surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY ...)`` numbers rows 1..N but moves every row
into one task.  ``assign_surrogate_key`` instead range-partitions and sorts the
rows on all order columns, numbers them by position, and adds one offset per
partition.  A hot leading value is split by the later columns.

A view can't store its rows, so ``numbering_view_sql`` cuts the sort key into
ordered buckets at boundary values sampled once and kept in a small Parquet
folder that the view reads:

    key = offset(bucket) + row_number() OVER (PARTITION BY bucket ORDER BY sort key)

Any boundaries give the same keys -- only the balance of the buckets depends on
them.  The sort key is a struct of all ordering columns; struct comparison
orders NULL fields first, as the row numbering does.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.materialize import store

# Sampled sort keys per bucket when choosing boundaries.
OVERSAMPLE = 16
# Buckets of a numbering view per shuffle partition, so that hashing them leaves few partitions idle.
BUCKETS_PER_PARTITION = 4


def sql_literal(value, dtype: T.DataType) -> str:
    """A Spark SQL literal of exactly ``dtype`` for a collected Python value."""
    name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {name})"
    if isinstance(dtype, T.StringType):
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if value else "FALSE"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST({int(value)} AS {name})"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        v = float(value)
        text = repr(v) if math.isfinite(v) else ("'NaN'" if math.isnan(v) else
                                                 ("'Infinity'" if v > 0 else "'-Infinity'"))
        return f"CAST({text} AS {name})"
    if isinstance(dtype, T.DecimalType):
        return f"CAST('{decimal.Decimal(value)}' AS {name})"
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat()}'"
    if isinstance(dtype, T.TimestampNTZType):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(dtype, T.TimestampType):
        stamp = value.astimezone(_dt.timezone.utc) if value.tzinfo else value
        return f"CAST('{stamp.isoformat(sep=' ')}' AS TIMESTAMP)"
    raise TypeError(f"no literal form for {name}")


def _sort_key_sql(order: Sequence[str]) -> str:
    """The bucketing key: a struct of all order expressions."""
    fields = ", ".join(f"'c{i}', {expr}" for i, expr in enumerate(order))
    return f"named_struct({fields})"


def _sampled_keys(df: DataFrame, order: Sequence[str], buckets: int, seed: int = 17) -> DataFrame:
    """A sample ``k`` of the sort keys.

    One counting pass, then a Bernoulli sample sized to about twice
    ``buckets * OVERSAMPLE`` rows whatever the table size; every task contributes
    in proportion to its rows.  Smaller inputs are sampled whole.
    """
    keyed = df.selectExpr(f"{_sort_key_sql(order)} AS k")
    fraction = min(1.0, 2.0 * buckets * OVERSAMPLE / max(1, keyed.count()))
    return keyed.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_bounds(df: DataFrame, order: Sequence[str], buckets: int) -> list[str]:
    """Up to ``buckets - 1`` ascending sort-key boundaries, as SQL literals."""
    if buckets <= 1:
        return []
    sample = _sampled_keys(df, order, buckets)
    key_type = sample.schema["k"].dataType
    rows = [r["k"] for r in sample.orderBy("k").collect()]
    if not rows:
        return []
    picks = []
    for i in range(1, buckets):
        value = rows[min(len(rows) - 1, (i * len(rows)) // buckets)]
        if not picks or picks[-1] != value:
            picks.append(value)
    out = []
    for value in picks:
        parts = ", ".join(
            f"'c{i}', {sql_literal(value[i], f.dataType)}" for i, f in enumerate(key_type.fields))
        out.append(f"named_struct({parts})")
    return out


def _bucket_case(key: str, bounds: Sequence[str], lo: int, hi: int) -> str:
    """Bucket number in [lo, hi] by binary search: bucket b holds keys in
    [bounds[b-1], bounds[b])."""
    if lo == hi:
        return str(lo)
    mid = (lo + hi + 1) // 2
    return (f"CASE WHEN {key} < {bounds[mid - 1]} THEN {_bucket_case(key, bounds, lo, mid - 1)} "
            f"ELSE {_bucket_case(key, bounds, mid, hi)} END")


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def assign_surrogate_key(df: DataFrame, order: Sequence[str], key_name: str,
                         buckets: int | None = None) -> DataFrame:
    """Prepend a gapless ``key_name`` numbering ``df`` 1..N in ``order``.

    ``order`` lists SQL expressions over ``df``'s columns, each ascending
    with NULL first; append tie-breaking columns to make the order total.
    ``df`` is computed once and stored.  Its rows are then dealt to ordered
    partitions, sorted, and stored with their position; the key is that position
    plus the rows of all partitions before.
    """
    ordered = [F.expr(o).asc_nulls_first() for o in order]
    rows = store(df)
    dealt = rows.repartitionByRange(buckets, *ordered) if buckets else rows.repartitionByRange(*ordered)
    # Spark's row ids hold the partition in the upper 31 bits and the position in the lower 33.
    row_id = F.monotonically_increasing_id()
    placed = store(dealt.sortWithinPartitions(*ordered).select("*", F.shiftright(row_id, 33).alias("_part"),
                                                               row_id.bitwiseAND((1 << 33) - 1).alias("_position")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    key = (F.col("_offset") + F.col("_position") + 1).alias(key_name)
    return placed.join(F.broadcast(offsets), "_part").select(key, *df.columns)


def store_bounds(df: DataFrame, order: Sequence[str], buckets: int, folder: str) -> None:
    """Write up to ``buckets - 1`` sort-key boundaries ``k`` to ``folder``.

    Only the sample, whose size depends on ``buckets`` alone, is sorted in one task.
    """
    tile = F.ntile(buckets).over(Window.orderBy("k")).alias("tile")
    (_sampled_keys(df, order, buckets).select("k", tile).groupBy("tile").agg(F.min("k").alias("k"))
     .where("tile > 1").select("k").distinct().coalesce(1).write.parquet(folder))


def numbering_view_sql(spark: SparkSession, source_sql: str, columns: Sequence[str], order: Sequence[str],
                       key_name: str, folder: str, buckets: int | None = None) -> str:
    """Text of a view that numbers the rows of ``source_sql`` 1..N in ``order`` (NULL first).

    Boundaries are sampled from the rows as they are now and written to the new
    ``folder``, which must last as long as the view.  Rows beyond all of them share
    the last bucket, so publish the view again after the source has grown much.
    The key comes first, followed by ``columns``.
    """
    source = spark.sql(source_sql)
    buckets = buckets or BUCKETS_PER_PARTITION * default_buckets(source)
    store_bounds(source, order, buckets, folder)
    # Binary search: a row's bucket is the number of boundaries up to its key.
    steps = ", ".join(str(1 << i) for i in reversed(range(buckets.bit_length())))
    bucket = f"aggregate(array({steps}), 0, (at, step) -> if(get(_bounds, at + step - 1) <= _sort_key, at + step, at))"
    cols = ", ".join(f"`{c}`" for c in columns)
    order_by = ", ".join(f"{expr} ASC NULLS FIRST" for expr in order)
    # The offsets have one row per bucket, which bounds their broadcast.
    return f"""
WITH keyed AS (
  SELECT *, {bucket} AS _bucket
  FROM (SELECT *, {_sort_key_sql(order)} AS _sort_key,
               (SELECT array_sort(collect_list(k)) FROM parquet.`{folder}`) AS _bounds
        FROM ({source_sql})) src
),
offsets AS (
  SELECT _bucket,
         coalesce(sum(_rows) OVER (ORDER BY _bucket
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset
  FROM (SELECT _bucket, count(1) AS _rows FROM keyed GROUP BY _bucket) counts
),
numbered AS (
  SELECT {cols}, _bucket, row_number() OVER (PARTITION BY _bucket ORDER BY {order_by}) AS _position
  FROM keyed
)
SELECT /*+ BROADCAST(offsets) */ CAST(offsets._offset + numbered._position AS BIGINT) AS `{key_name}`, {cols}
FROM numbered JOIN offsets ON numbered._bucket = offsets._bucket
"""
