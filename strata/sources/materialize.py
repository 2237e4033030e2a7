"""Materialize intermediate results in the shared checkpoint folder.

Rows are written once as Parquet under the folder named by the session's
``spark.checkpoint.dir`` and read back, which cuts the lineage: later jobs
read the stored rows instead of recomputing them, a lost executor costs a
re-read rather than a recomputation, scans of the stored rows prune columns,
and Spark's planner sees the real file sizes.  The row count is observed on
the write itself, giving a proven size bound for broadcast decisions without
a second pass.  ``store`` also removes the shuffle files of the rows it wrote,
as nothing reads them again.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.config import shared_dir

# Bytes assumed per row of a narrow lookup (a key and a few short columns)
# when turning the broadcast byte threshold into a row limit.
LOOKUP_ROW_BYTES = 64

# Removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written by this process, for ``release_stored``.
_stored: list[str] = []
# Per session, the writes under way that remove their shuffle files and the setting before them.
_cleaning: dict[SparkSession, tuple[int, str]] = {}
_lock = threading.Lock()


def _new_folder(spark: SparkSession) -> str:
    path = f"{shared_dir(spark)}/strata-materialized/{uuid.uuid4().hex}"
    _stored.append(path)
    return path


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that begin inside leave no shuffle files; several threads may share the session."""
    with _lock:
        writes, before = _cleaning.get(spark) or (0, spark.conf.get(SHUFFLE_CLEANUP, "false"))
        _cleaning[spark] = writes + 1, before
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            writes, before = _cleaning.pop(spark)
            if writes > 1:
                _cleaning[spark] = writes - 1, before
            else:
                spark.conf.set(SHUFFLE_CLEANUP, before)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return the stored rows."""
    spark = df.sparkSession
    path = _new_folder(spark)
    with _shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(*frames: DataFrame) -> None:
    """Delete the rows that ``store`` wrote for ``frames``, when no result reads them any more."""
    for df in frames:
        names = {file.split("/")[-2] for file in df.inputFiles()[:1]}
        for path in [p for p in _stored if p.rsplit("/", 1)[1] in names]:
            _stored.remove(path)
            _delete(df.sparkSession, path)


def store_keyed(df: DataFrame, name: str = "_row") -> DataFrame:
    """Store ``df`` with a number of its own per row, ``name``, for ids that are missing or repeated."""
    return store(df.withColumn(name, F.monotonically_increasing_id()))


def _delete(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def release_stored(spark: SparkSession) -> int:
    """Delete the folders this process stored; return how many.

    Call it when every result that reads them has been written or collected.
    """
    count = 0
    while _stored:
        count += _delete(spark, _stored.pop())
    return count


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Store ``df`` in the shared folder; return the stored rows and their count."""
    spark = df.sparkSession
    path = _new_folder(spark)
    obs = Observation(f"materialized_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(obs.get["rows"])


def broadcast_row_limit(spark: SparkSession) -> int:
    """Most rows of a narrow lookup that may be broadcast.

    Derived from ``spark.sql.autoBroadcastJoinThreshold``; 0 when
    broadcasting is switched off.
    """
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    text = text.removesuffix("b")
    scale = units.get(text[-1:], 1)
    value = int(float(text.rstrip("kmgt") or 0) * scale)
    return max(0, value // LOOKUP_ROW_BYTES)
