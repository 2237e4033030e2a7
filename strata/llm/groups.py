"""Compare rows within groups of any size, in bounded pieces.

A group whose rows must all be compared with each other is cut into blocks by
a hash of the row.  Every pair of blocks meets in one *tile*, so no task holds
more than two blocks of a group, however many rows share its key, and no pair
of rows is missed.  Inside a tile links are reduced to a spanning forest:
as many links as rows at most, with the same connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def tile_groups(rows: DataFrame, key: str, row_id: str, block_rows: int) -> DataFrame:
    """``rows`` repeated so that all rows of a ``key`` meet in pairs of blocks.

    Adds the column ``tile`` (long): rows that share it are to be compared.
    Groups of up to ``block_rows`` rows form a single tile and are not
    repeated.  ``rows`` is read twice and should be stored.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > block_rows)
             .select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64(F.lit(7), row_id), blocks).cast("int")
    return (rows.join(large, key, "left")
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("tile", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_blocks", "_own", "_other"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` so that no group spans two pieces."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of linked positions; a label is a position's smallest fellow."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := labels[labels], labels):
            labels = up
