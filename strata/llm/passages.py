"""Near-duplicate passages inside different texts, by compact windows.

A text is its sequence of word shingles.  The smallest hash within a stretch of
text is its signature.  The Cartesian tree over the hashes splits the text at
its smallest hash, then both sides likewise; each node stands for one compact
window: all stretches around that position, within its bounds, share its
signature.  A text of n shingles has about 2n/t windows with room for t
shingles, instead of n^2 stretches.

Similar passages differ in so few words that they have a long stretch of
shingles in common: at 0.8, one changed word at most in a passage of 50 leaves 21
shingles or more that are equal and in a row.  Their signature is the same in
both texts, and so are the words on its longer side.  Texts meet by a join on
these words, so no similar pair is missed, while short phrases that many texts
share part ways.  There the texts are laid over each other at the common
shingle.  A pair counts if a passage around it has a Jaccard similarity of at
least ``similarity``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.groups import merge_labels, tile_groups, whole_groups
from strata.sources.materialize import release, store

SHINGLE_WORDS = 5
# Words a passage may be moved by insertions and deletions around the common shingle.
MOST_SHIFT = 4
BLOCK_ROWS = 2048
# Stands for no shingle, beyond a text's ends.
ABSENT = 0xFFFF
_odd = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]


def shingle_hashes(text: str, words_known: dict[str, int]) -> np.ndarray:
    """64-bit hashes of the text's shingles of words."""
    from xxhash import xxh64_intdigest

    words = text.split()
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64)
    if len(words_known) > 500_000:
        words_known.clear()
    ids = np.array([words_known.get(w) or words_known.setdefault(w, xxh64_intdigest(w)) for w in words], np.uint64)
    out = np.zeros(len(ids) - SHINGLE_WORDS + 1, np.uint64)
    for i in range(SHINGLE_WORDS):
        out = (out ^ ids[i:i + len(out)]) * _odd[0]
        out ^= out >> np.uint64(29)
    return out


def _over_stretches(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every stretch of ``length`` values."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values, size = pick(values[:-step], values[step:]), size + step
    return values


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Hashes above zero of the shingles, whose order makes the tree."""
    hashes = (shingles ^ np.uint64(1)) * _odd[1]
    return hashes ^ hashes >> np.uint64(32) | np.uint64(1)


def tree_nodes(hashes: np.ndarray, least: int) -> np.ndarray:
    """Places of the tree nodes whose windows have room for ``least`` shingles.

    These are the smallest hashes of some stretch of that length.  Equal
    neighbours, as in one word said many times, have the same window: the first
    and the last of them stand for all.
    """
    lowest = _over_stretches(np.minimum, hashes, least)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    node = _over_stretches(np.maximum, np.pad(lowest, least - 1), least) == hashes
    return np.flatnonzero(node & ~(same[1:] & same[:-1]))


def window_bounds(hashes: np.ndarray, centre: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last place before a smaller hash, at most ``least - 1`` from each ``centre``."""
    smaller = np.pad(hashes, least)[centre[:, None] + np.arange(2 * least + 1)] < hashes[centre, None]
    smaller[:, [0, -1]] = True
    return centre - smaller[:, least - 1::-1].argmax(1), centre + smaller[:, least + 1:].argmax(1)


def most_missing(least: int, similarity: float) -> int:
    """How many of ``least`` shingles a similar passage may lack."""
    return int(least - 2 * least * similarity / (1 + similarity))


def common_stretch(least: int, similarity: float) -> int:
    """Shingles in a row that similar passages of ``least`` shingles have in common at least.

    A difference inside a passage takes ``SHINGLE_WORDS - 1`` shingles or more.
    """
    missing = most_missing(least, similarity)
    return max(1, -(-(least - missing) // (missing // (SHINGLE_WORDS - 1) + 1)))


def window_keys(shingles: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of the compact windows with room for ``stretch`` shingles.

    A key covers the words on one side of the signature, up to half a stretch
    away; sides that a smaller hash or the text's end cuts off have none.
    """
    half = stretch // 2
    hashes = signatures(shingles)
    nodes = tree_nodes(hashes, stretch)
    left, right = window_bounds(hashes, nodes, half + 1)
    keys, places = [], []
    for side, at in ((-1, nodes[nodes - left == half]), (1, nodes[right - nodes == half])):
        key = hashes[at]
        for distance in (*range(SHINGLE_WORDS, half, SHINGLE_WORDS), half):
            key = (key ^ shingles[at + side * distance]) * _odd[side]
            key ^= key >> np.uint64(31)
        keys.append(key), places.append(at)
    return np.concatenate(keys), np.concatenate(places)


def _windows(least: int, stretch: int):
    """The keys and places of each text's windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            keys, numbers, places = [], [], []
            for number, text in zip(batch.column("number").to_pylist(), batch.column("text")):
                shingles = shingle_hashes(text.as_py(), known)
                if len(shingles) >= least:
                    key, place = window_keys(shingles, stretch)
                    keys.append(key), places.append(place), numbers.append(np.full(len(key), number))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(numbers).astype(np.int64)),
                     pa.array(np.concatenate(places).astype(np.int32))], ["key", "number", "place"])

    return run


def _contents(least: int):
    """Per window the shingles around its centre, where passages can lie, in one width."""
    around = np.arange(1 - least, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            windows = batch.column("windows")
            ends = windows.offsets.to_numpy() - windows.offsets[0].as_py()
            key, place = (f.to_numpy() for f in windows.flatten().flatten())
            for n, (number, text) in enumerate(zip(batch.column("number").to_pylist(), batch.column("text"))):
                shingles = shingle_hashes(text.as_py(), known)
                short = np.pad(np.minimum(shingles >> np.uint64(48), ABSENT - 1).astype("<u2"), least, constant_values=ABSENT)
                for first in range(ends[n], ends[n + 1], 20_000):
                    own = slice(first, min(first + 20_000, ends[n + 1]))
                    rows = short[place[own, None] + least + around]
                    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (2 * len(around))
                    packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[own]), pa.array(np.full(len(rows), number, np.int64)), pa.array(place[own]), packed],
                        ["key", "number", "centre", "shingles"])

    return run


def common_passages(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """First and last start, relative to the centre, of similar passages in rows of ``a`` and ``b``.

    Rows hold shingles aligned at the common one, ``ABSENT`` where there is none.  A
    first start of ``least`` or more means that there is no such passage.
    """
    width = a.shape[1]
    hit = np.zeros(a.shape, bool)
    for shift in range(-MOST_SHIFT, MOST_SHIFT + 1):
        lo, hi = max(0, -shift), min(width, width - shift)
        hit[:, lo:hi] |= a[:, lo:hi] == b[:, lo + shift:hi + shift]
    hit &= a != ABSENT
    sums = np.cumsum(np.pad(hit, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    shared = sums[:, least:] - sums[:, :-least]
    good = shared >= similarity * (2 * least - shared)
    first = np.where(good.any(1), good.argmax(1), least)
    return first, good.shape[1] - 1 - good[:, ::-1].argmax(1)


def may_share(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> np.ndarray:
    """Rows that could hold a similar passage, judged by every fifth shingle.

    A passage covers at least ``least // 5`` of these places, and misses no more
    of them than it misses shingles in all, so no similar passage is passed over.
    """
    missing = most_missing(least, similarity)
    places = np.arange((least - 1) % 5, a.shape[1], 5)
    own, hit = a[:, places], np.zeros((len(a), len(places)), bool)
    for shift in range(-MOST_SHIFT, MOST_SHIFT + 1):
        at = places + shift
        inside = (at >= 0) & (at < a.shape[1])
        hit[:, inside] |= own[:, inside] == b[:, at[inside]]
    return (hit & (own != ABSENT)).sum(1) >= least // 5 - missing


def _linked(least: int, similarity: float):
    """The stretch around each window that recurs in another of its tile's texts.

    All pairs of texts are compared.  Windows with similar passages share a ``label``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in whole_groups(batches, "tile"):
            tile, text, centre = (piece[c].to_numpy() for c in ("tile", "number", "centre"))
            rows = np.frombuffer(b"".join(piece["shingles"].to_pylist()), "<u2").reshape(-1, 2 * least - 1)
            labels, first, last = np.arange(len(tile)), np.full(len(tile), least), np.full(len(tile), -1)
            at, step = np.arange(len(tile) - 1), 1
            while len(at := at[at + step < len(tile)]) and len(at := at[tile[at] == tile[at + step]]):
                apart = at[text[at] != text[at + step]]
                for i in np.array_split(apart, len(apart) // 8192 + 1):
                    i = i[may_share(rows[i], rows[i + step], least, similarity)]
                    low, high = common_passages(rows[i], rows[i + step], least, similarity)
                    i, low, high = (c[low < least] for c in (i, low, high))
                    # Every passage covers the centre, so their union has no gap.
                    for own in (i, i + step):
                        first[own], last[own] = np.minimum(first[own], low), np.maximum(last[own], high)
                    labels = merge_labels(labels, i, i + step)
                step += 1
            found = np.flatnonzero(first < least)
            yield pa.RecordBatch.from_pydict({
                "number": text[found], "start": np.maximum(0, centre[found] + first[found] - least + 1),
                "end": centre[found] + last[found] + SHINGLE_WORDS, "label": tile[found] ^ labels[found]})

    return run


def merge_overlaps(found: DataFrame) -> DataFrame:
    """``found`` with the ``start`` of the whole passage: overlapping and touching stretches of a text are one."""
    text = Window.partitionBy("number").orderBy("start", "end")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("start") > reached, F.lit(True)), F.col("start"))
    return found.withColumn("_begins", begins).withColumn(
        "start", F.max("_begins").over(text.rowsBetween(Window.unboundedPreceding, 0))).drop("_begins")


def repeated_passages(docs: DataFrame, passage_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``passage_words`` words that recur in another text.

    Returns ``doc_id``, ``other_id``, ``start`` and ``end`` (word positions in
    ``doc_id``'s text, end exclusive), ``copy`` and ``passage``, one row per passage
    of a text.  Passages that are similar, directly or through others, share the
    number ``passage``; each names the smallest id that has one of them (which
    names the largest), so the result grows with the texts and not with their
    pairs.  Whole copies are compared once, under their smallest id; each copy has
    one row with ``copy`` true and no ``passage``, naming the copy of smallest id
    in the same way.  Null, empty and shorter texts, and rows without an id, have
    no passages.  Different texts with one id are compared too, also with each other.
    """
    least = passage_words - SHINGLE_WORDS + 1
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("number"), "text")
    same = store(rows.select("doc_id", "number", F.md5("text").alias("digest"),
                             F.regexp_count("text", F.lit(r"(?U)[^\s\x1C-\x1F]+")).alias("words")).where(f"words >= {passage_words}"))
    first = same.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("number").alias("number"))
    names = store(first.select("number", F.col("first").alias("doc_id")))
    windows = store(rows.select("number", "text").mapInArrow(
        _windows(least, common_stretch(least, similarity)), "key long, number long, place int").distinct())
    shared = (windows.groupBy("key").agg(F.min("number").alias("a"), F.max("number").alias("b"))
              .where("a <> b").select("key"))
    met = windows.join(shared, "key", "left_semi").groupBy("number").agg(
        F.collect_list(F.struct("key", "place")).alias("windows")).join(names, "number")
    texts = rows.join(met, ["doc_id", "number"]).dropDuplicates(["doc_id", "number"])
    contents = store(texts.select("number", "text", "windows").mapInArrow(
        _contents(least), "key long, number long, centre int, shingles binary"))
    release(windows)
    tiles = (tile_groups(contents, "key", "number", BLOCK_ROWS).drop("key")
             .repartition("tile").sortWithinPartitions("tile"))
    found = store(merge_overlaps(tiles.mapInArrow(
        _linked(least, similarity), "number long, start long, end long, label long"))
        .withColumn("node", F.xxhash64("number", "start")))
    release(contents)
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    passages = store(found.groupBy("node", "number", "start").agg(F.max("end").alias("end")).join(classes, "node")
                     .join(names, "number").select("doc_id", "start", "end", F.col("component").alias("passage")))
    release(found, names)
    ends = passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    other = F.expr("if(doc_id = first, last, first)").alias("other_id")
    passages = passages.join(ends, "passage").select("doc_id", other, "start", "end", F.lit(False).alias("copy"), "passage")
    copies = same.join(first.where("first <> last").drop("number"), "digest").select(
        "doc_id", other, F.lit(0).cast("long").alias("start"), F.col("words").cast("long").alias("end")).distinct()
    return passages.union(copies.select("*", F.lit(True).alias("copy"), F.lit(None).cast("long").alias("passage")))
