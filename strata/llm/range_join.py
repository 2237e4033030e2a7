"""Near-duplicate vectors by an exact range join in metric space.

Cosine similarity of unit vectors bounds their Euclidean distance, so close
pairs lie within a radius.  Pivots partition the vectors: each belongs to the
cell of its nearest pivot.  A cell is packed into blocks of bounded size that
know how far their vectors lie from the pivot.  By the triangle inequality two
blocks hold a close pair only if their pivots are no farther apart than both
reaches and the radius; such blocks meet once, in a join that moves packed
blocks and writes no copies of vectors.

How many blocks meet depends on the data: few when vectors cluster, most when
they point evenly in all of many dimensions.  Then the work grows with the
square of the table, but neither what a task holds nor what is written does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.groups import merge_labels
from strata.sources.materialize import store

# Vectors per cell aimed at, cells at most (their pivots go to every task), and
# components of vectors per block of a cell.
CELL_ROWS, MOST_CELLS, BLOCK_VALUES = 8192, 1024, 1 << 19
# Added to distances before comparing them, against rounding.
SLACK = 1e-6


def _unit(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * unit @ pivots.T))


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that can be compared, with their ids' number and smallest."""
    size = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return (vectors.where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x)
                                                             | (F.abs(x) == float("inf"))))
            .groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
            .where((size > 0) & (size < float("inf"))).withColumn("node", F.xxhash64("v")))


def _dealt(pivots: np.ndarray, blocks: dict[int, int] | None):
    """Vectors per cell, or, given each cell's number of blocks, the vectors with their block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            home = _distances(_unit(_rows(batch.column("v"))), pivots).argmin(1)
            if blocks is None:
                cell, count = np.unique(home, return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": cell, "count": count})
                continue
            own = np.array([blocks.get(cell, 1) for cell in range(len(pivots))], np.uint64)
            salt = batch.column("node").to_numpy().view(np.uint64) % own[home]
            yield pa.RecordBatch.from_arrays([pa.array((home << 32) + salt.astype(np.int64)), *batch.columns],
                                             ["block", *batch.schema.names])

    return run


def _packed(pivots: np.ndarray):
    """A block's vectors as one row, with its cell and their greatest distance from the pivot."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        values, number = _rows(block["v"].combine_chunks()), block["block"][0].as_py()
        reach = _distances(_unit(values), pivots[[number >> 32]]).max()
        return pa.table({"block": [number], "cell": pa.array([number >> 32], pa.int32()), "reach": [reach], **{
            name: pa.array([column.tobytes()], pa.binary()) for name, column in (
                ("nodes", block["node"].to_numpy()), ("copies", block["copies"].to_numpy()), ("vectors", values))}})

    return run


def similar_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of unit vectors of ``a`` and ``b`` with at least ``least`` cosine similarity.

    Single precision settles all pairs but those close to the limit, which are computed in double.
    """
    cosine = a.astype(np.float32) @ b.astype(np.float32).T
    rounding = (a.shape[1] + 8) * 2.0 ** -22
    i, j = np.nonzero(cosine >= least - rounding)
    unsure = np.flatnonzero(cosine[i, j] < least + rounding)
    wrong = [some[np.einsum("ij,ij->i", a[i[some]], b[j[some]]) < least]
             for some in np.array_split(unsure, len(unsure) // 65536 + 1)]
    keep = np.ones(len(i), bool)
    keep[np.concatenate(wrong)] = False
    return i[keep], j[keep]


def _block_links(least: float, radius: float, pivots: np.ndarray, kind: type):
    """Neighbour counts of the vectors of two blocks that meet, and links that join their classes."""
    def links_of(pair: dict) -> pa.RecordBatch:
        (node, copies, unit), (node_b, copies_b, unit_b) = (
            (np.frombuffer(pair[f"nodes_{s}"], np.int64), np.frombuffer(pair[f"copies_{s}"], np.int64),
             _unit(np.frombuffer(pair[f"vectors_{s}"], kind).reshape(-1, pivots.shape[1]))) for s in "ab")
        same = pair["block_a"] == pair["block_b"]
        mine = np.flatnonzero(_distances(unit, pivots[[pair["cell_b"]]])[:, 0] <= pair["reach_b"] + radius + SLACK)
        there = np.flatnonzero(_distances(unit_b, pivots[[pair["cell_a"]]])[:, 0] <= pair["reach_a"] + radius + SLACK)
        shift = 0 if same else len(node)
        both = node if same else np.concatenate([node, node_b])
        labels, links = np.arange(len(both)), np.zeros(len(both), np.int64)
        for at in range(0, len(mine), 512):
            i, j = similar_pairs(unit[mine[at:at + 512]], unit_b[there], least)
            i, j = mine[at + i], there[j]
            if same:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies_b[j])
            np.add.at(links, j + shift, copies[i])
            labels = merge_labels(labels, i, j + shift)
        linked = links > 0
        return pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (both, links, both[labels])],
                                          ["node", "links", "linked"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield links_of({name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns)})

    return run


def _links(vectors: DataFrame, pivots: np.ndarray, least: float) -> DataFrame:
    """``links`` of each ``node`` of ``vectors``, by the ``linked`` node that stands for its class."""
    radius = math.sqrt(max(0.0, 2.0 - 2.0 * least))
    element = vectors.schema["v"].dataType.elementType.simpleString()
    rows = max(1, BLOCK_VALUES // pivots.shape[1])
    counts = vectors.select("v").mapInArrow(_dealt(pivots, None), "cell long, count long").groupBy("cell").agg(F.sum("count"))
    sizes = {cell: math.ceil(count / rows) for cell, count in counts.collect()}
    blocks = store(vectors.select("node", "copies", "v").mapInArrow(
        _dealt(pivots, sizes), f"block long, node long, copies long, v array<{element}>").groupBy("block").applyInArrow(
        _packed(pivots), "block long, cell int, reach double, nodes binary, copies binary, vectors binary"))
    apart = _distances(pivots, pivots)
    reachable = vectors.sparkSession.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(apart)], "cell int, apart array<double>")
    a, b = (frame.select([F.col(c).alias(f"{c}_{side}") for c in frame.columns]) for side, frame in (
        ("a", blocks.join(F.broadcast(reachable), "cell").repartition(sum(sizes.values()))), ("b", blocks)))
    meet = a.crossJoin(b).where((F.col("block_a") <= F.col("block_b")) & (
        F.get("apart_a", F.col("cell_b")) <= F.col("reach_a") + F.col("reach_b") + F.lit(radius + SLACK))).drop("apart_a")
    found = meet.mapInArrow(_block_links(least, radius, pivots, np.float32 if element == "float" else np.float64),
                            "node long, links long, linked long")
    return store(found.groupBy("node", "linked").agg(F.sum("links").alias("links")))


def cosine_near_duplicates(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Links between vectors of at least ``least`` cosine similarity.

    Returns per row ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (it is the row's
    own).  Null and zero vectors and those with null or non-finite components
    link with nothing.  All vectors have one length.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{'float' if single else 'double'}>").alias("v"))
    distinct = store(_usable(rows))
    cells = min(MOST_CELLS, math.ceil(distinct.count() / CELL_ROWS))
    pivots = [r["v"] for r in distinct.orderBy("node").limit(cells).collect()]
    if pivots:
        found = _links(distinct, _unit(np.array(pivots)), least)
    else:
        found = vectors.sparkSession.createDataFrame([], "node long, links long, linked long")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    classes = (distinct.select("node", "first", "copies").join(counts, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("component", "node")))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = store(classes.join(smallest, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    usable = rows.withColumn("node", F.xxhash64("v")).join(named, "node", "left")
    component = F.coalesce("component_id", "id")
    return usable.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
