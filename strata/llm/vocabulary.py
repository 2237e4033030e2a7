"""Vocabulary files and batches of texts inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 8 << 20
CACHED_WORDS = 400_000
WORD_BPE_FILE = "word_bpe_49k.json"


def share_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to the executors once; return its name there."""
    name = os.path.basename(path)
    if not any(str(f).endswith(f"/{name}") for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(path)
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that none holds more than ``most_bytes`` of ``column``, but for single rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
