"""Near-duplicates by SimHash: fingerprints that differ in a few bits.

A text's fingerprint has 64 bits; a bit is set when it is set in more than
half of the XXH64 hashes of the text's word shingles.  Two fingerprints that
differ in at most ``max_bits`` bits, cut into ``max_bits + 2`` blocks, agree in
two blocks at least (the pigeonhole principle), so distinct fingerprints meet
in groups of equal block pairs and are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.groups import free_name, merge_labels, tile_groups, whole_groups
from strata.sources.materialize import store, store_keyed

HASH_SEED = 42
# Blocks in which every linked pair agrees; more of them make smaller groups
# and more keys per fingerprint.
EQUAL_BLOCKS = 2
BLOCK_ROWS = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of one UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(first, last)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``id_col`` and the text's fingerprint as a signed long.

    Words are runs without ASCII white space, A-Z lower-cased; a text with
    fewer words than ``shingle`` is one shingle, a null or empty text has the
    fingerprint 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _block_masks(blocks: int) -> list[int]:
    """Masks over every choice of ``EQUAL_BLOCKS`` blocks, as signed longs."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(pick) for pick in combinations(single, EQUAL_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at ``max_bits`` or fewer
    differing bits, reduced to a spanning forest per compared group."""
    masks = _block_masks(max_bits + EQUAL_BLOCKS)
    keys = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"))
    tiles = (tile_groups(keys, "key", "fingerprint", BLOCK_ROWS).select("tile", "fingerprint")
             .repartition("tile").sortWithinPartitions("tile"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in whole_groups(batches, "tile"):
            tile, value = piece["tile"].to_numpy(), piece["fingerprint"].to_numpy().view(np.uint64)
            labels, at, step = np.arange(len(tile)), np.arange(len(tile) - 1), 1
            while len(at := at[at + step < len(tile)]) and len(at := at[tile[at] == tile[at + step]]):
                near = at[np.bitwise_count(value[at] ^ value[at + step]) <= max_bits]
                if len(near):
                    labels = merge_labels(labels, near, near + step)
                step += 1
            moved = np.flatnonzero(labels != np.arange(len(tile)))
            yield pa.RecordBatch.from_arrays([pa.array(value[moved].view(np.int64)),
                                              pa.array(value[labels[moved]].view(np.int64))], ["a", "b"])

    return tiles.mapInArrow(run, "a long, b long")


def simhash_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links of
    ``max_bits`` or fewer differing bits.

    Equal fingerprints are collapsed first, so groups of copies cost one row.
    A row with a null id gets its group's smallest id, null if it has none.
    """
    prints = store(simhash_fingerprints(docs, shingle, id_col, text_col))
    distinct = store(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")))
    roots = connected_components(close_links(distinct, max_bits))
    classes = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root"))
    smallest = classes.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = store(classes.join(smallest, "_root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Of rows that share this id one stays; a row without an id stays if its group has no id.
    """
    row = free_name(docs, "_row")
    rows = store_keyed(docs, row)
    groups = simhash_near_duplicates(rows, shingle, max_bits, row, text_col).join(rows.select(row, id_col), row)
    kept = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col(id_col).isNull().alias("missing"), id_col, row)).alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").drop(row)
