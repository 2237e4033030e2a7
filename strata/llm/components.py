"""Connected components of a table of links, without a driver-side graph.

Large-star and small-star steps alternate: each points nodes at the smallest
neighbour they know until every component is a star around its smallest node.
Each step is a minimum per node (combined before the shuffle) and a join, and
is stored in the shared folder, which keeps plans short and survives lost
executors.  The number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.sources.materialize import release, store


def _observed(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Store the links; return them with their count and a hash of the set."""
    seen = Observation(f"links_{uuid.uuid4().hex}")
    stored = store(links.observe(seen, F.count(F.lit(1)).alias("n"),
                                 F.bit_xor(F.xxhash64("a", "b")).alias("x")))
    return stored, (seen.get["n"], seen.get["x"])


def _to_smallest(links: DataFrame, keep_centre: bool) -> DataFrame:
    """Point the larger ends ``a`` of each ``b`` at the smallest node around."""
    smallest = links.groupBy("c").agg(F.min("d").alias("m")).select("c", F.least("c", "m").alias("m"))
    moved = links.join(smallest, "c")
    if keep_centre:
        out = moved.select(F.col("d").alias("a"), F.col("m").alias("b")).union(smallest.select("c", "m"))
    else:
        out = moved.where("d > c").select(F.col("d").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has the long columns ``a`` and ``b`` in any order and number;
    rows with a null end or equal ends link nothing.  Returns ``node`` and
    ``component`` for the nodes of all other links.
    """
    links, state = _observed(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                          F.least("a", "b").alias("b")).distinct())
    while state[0]:
        both = links.select(F.col("a").alias("c"), F.col("b").alias("d")).union(
            links.select(F.col("b").alias("c"), F.col("a").alias("d")))
        large = _to_smallest(both, keep_centre=False)
        small = _to_smallest(large.select(F.col("a").alias("c"), F.col("b").alias("d")), keep_centre=True)
        old, (links, now) = links, _observed(small)
        release(old)
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
