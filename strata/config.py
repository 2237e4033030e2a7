"""Run settings shared by every job: the run clock and session defaults."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# The run clock.  One value per run enters the silver load stamp, the
# future-birth-date rule and the date-range checks, so a rerun with the same
# clock gives identical tables.
AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Session settings the jobs are designed around: ANSI arithmetic (overflow
# and impossible dates raise instead of wrapping), adaptive execution for
# runtime join choice, partition coalescing and skewed-partition splitting.
SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "strata", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from the session's ``spark.checkpoint.dir``, else the checkpoint
    folder set on the context, else a folder under the warehouse.  A warehouse
    on one machine's disk is accepted only when Spark itself runs on that one
    machine: on a cluster each executor would write to its own disk.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
        on_one_machine = path.startswith(("file:", "/"))
        if on_one_machine and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for one job run."""
    return uuid.uuid4().hex


def as_of_literal(as_of: _dt.datetime = AS_OF) -> str:
    """The clock as SQL text; built from text so no time-zone shift applies."""
    return as_of.strftime("%Y-%m-%d %H:%M:%S")
