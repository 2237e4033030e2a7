"""Best-fit packing of tokenised documents into sequences of a fixed length.

Lengths and gaps are whole numbers up to the sequence length, so the sorted
documents and the sorted gaps both collapse into runs of equal size.  Packing
proceeds in supersteps from the longest documents to the shortest: a run of
documents takes the successor gaps (the smallest that are large enough),
documents of a run that compete for the same gaps are settled by rank, the
gaps shrink, and the next superstep follows.  Only the run lengths pass
through the driver: one number per possible length, whatever the corpus size.
Ranks are counted per task and offset, and every document finds its place by
looking its rank up in the bounded list of decisions.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.stream_bpe import text_encoder
from strata.llm.vocabulary import share_file, slices
from strata.sources.materialize import store

SEPARATOR_ID = 0


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Cut each document's ids, with a closing separator, into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``,
    with the writing task and the piece's rank among equal lengths there.  A
    null or empty text is the separator alone.
    """
    name = share_file(docs.sparkSession, tokenizer_file)
    end = np.array([SEPARATOR_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, ranks = text_encoder(name), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, "text"):
            out = []
            encoded, starts = encoder.encode(batch.column("text"))
            for doc_id, first, last in zip(batch.column("doc_id"), starts, starts[1:]):
                ids = encoded[first:last].tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    out.append((doc_id.as_py(), piece, at // 4, length, zlib.crc32(part), task, ranks[length]))
                    ranks[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    id_kind = docs.schema["doc_id"].dataType
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"]
    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(id_kind), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {id_kind.simpleString()}, piece int, start long, length long, ids_crc32 long, "
             "task int, rank_in_task long")


def best_fit_decisions(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place runs of equal lengths, longest first, into the smallest gaps that fit.

    ``counts`` holds the number of pieces per length.  Each decision ``(length,
    first rank, first sequence, offset)`` says that the pieces of that length,
    from that rank up to the next decision's, go one each into consecutive
    sequences, at that offset.
    """
    decisions, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences (first, count)
    sizes: list[int] = []

    def add(gap: int, first: int, count: int) -> None:
        if gap:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                taken = min(left, count)
                if taken < count:
                    gaps[gap].append((first + taken, count - taken))
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                # No gap fits: open sequences, each for as many pieces of this length as it holds.
                gap, first, taken = capacity, opened, -(-left // (capacity // length))
                opened += taken
            decisions.append((length, rank, first, capacity - gap))
            add(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return decisions


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every token of every document into sequences of ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).  Documents
    longer than a sequence are cut, no other is.  Repeated rows are packed as
    often as they occur; an empty table gives no rows.
    """
    pieces = store(token_pieces(docs, tokenizer_file, capacity))
    per_task = pieces.groupBy("length", "task").count()
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    decisions = sorted(best_fit_decisions(counts, capacity))
    length, first_rank, sequence, offset = (np.array(c, np.int64) for c in zip(*decisions or [(0, 0, 0, 0)]))
    # One sorted key: every length's decisions follow each other by rank.
    most = max([0, *counts.values()]) + 1
    if most * (capacity + 1) >= 1 << 63:
        raise ValueError("too many pieces of one length for 64-bit ranks")
    keys = length * most + first_rank

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank_in_task")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * most + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + rank - first_rank[at]), pa.array(offset[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {id_kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
