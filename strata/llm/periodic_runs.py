"""Stretches of words that repeat with a period: loops, stuck templates, copied lists.

A run is a longest stretch in which words ``period`` apart are equal, at least
three periods and ``SHORTEST_RUN`` words long.  Periods are searched in ranges,
each a scale of its own.  Stretches of words as long as the scale's longest
period are hashed, and each window of neighbours keeps its smallest hash, the
minimizer.  Inside a run the windows one period apart hold the same words, so
two equal minimizers stand exactly one period apart; such pairs are the seeds
that are extended word by word.  For periods too short for windows every lag
is scanned directly.  All texts of a batch are searched together, parted by
words that occur nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vocabulary import slices

SHORTEST_RUN = 24
SCANNED_PERIODS = 12
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def equal_stretch(codes: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest range around ``at`` whose words equal those ``lag`` later (``at`` must be one)."""
    left, right, step = at, at + 1, 32
    while right < len(codes) - lag:
        size = min(step, len(codes) - lag - right)
        apart = codes[right:right + size] != codes[right + lag:right + lag + size]
        if apart.any():
            right += int(apart.argmax())
            break
        right, step = right + size, step * 2
    step = 32
    while left > 0:
        size = min(step, left)
        apart = codes[left - size:left] != codes[left + lag - size:left + lag]
        if apart.any():
            left -= int(apart[::-1].argmax())
            break
        left, step = left - size, step * 2
    return left, right


def extend(codes: np.ndarray, seeds: np.ndarray, lag: int, found: dict[tuple[int, int], int]) -> None:
    """Add the runs of period ``lag`` around ``seeds``, ascending positions that equal the word ``lag`` later.

    A stretch that also has a shorter period is kept under the shortest.
    """
    done = 0
    for at in seeds.tolist():
        if at < done:
            continue
        start, done = equal_stretch(codes, at, lag)
        if done - start + lag >= max(SHORTEST_RUN, 3 * lag):
            span = (start, done + lag)
            found[span] = min(lag, found.get(span, lag))


def scan_lag(codes: np.ndarray, lag: int, found: dict[tuple[int, int], int]) -> None:
    """Find runs of one short period.

    Their equal positions are so many in a row that three neighbours of a coarse grid fall among them.
    """
    step = max(1, max(SHORTEST_RUN - lag, 2 * lag) // 4)
    same = codes[:-lag:step] == codes[lag::step]
    extend(codes, np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * step, lag, found)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of 64-bit hashes (the finishing steps of SplitMix64)."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, in time that doesn't depend on ``width``."""
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    rows = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(keys) - width + 1], ahead[width - 1:len(keys)])


def minimizer_pairs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's minimizer with its next equal: positions and distances."""
    places = np.arange(len(hashes), dtype=np.uint64)
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | places
    chosen = (window_minima(keys, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
    order = chosen[np.argsort(hashes[chosen], kind="stable")]
    equal = hashes[order[:-1]] == hashes[order[1:]]
    return order[:-1][equal], (order[1:] - order[:-1])[equal]


def find_runs(codes: np.ndarray, ends: np.ndarray) -> dict[tuple[int, int], int]:
    """Runs in ``codes``, texts that each close with a value of their own at ``ends``, as (start, end): period."""
    found: dict[tuple[int, int], int] = {}
    sizes = np.diff(ends, prepend=-1)
    for lag in range(1, min(SCANNED_PERIODS, int(sizes.max(initial=1) - 1) // 3) + 1):
        scan_lag(codes, lag, found)
    # Texts too short for a scale's periods are left out from there on.
    places = np.arange(len(codes))
    hashes, span, low = mixed(codes.astype(np.uint64), codes.astype(np.uint64)), 1, SCANNED_PERIODS
    while True:
        long_enough = sizes > 3 * (low + 1)
        if not long_enough.all():
            keep = np.repeat(long_enough, sizes)
            places, hashes, sizes = places[keep], hashes[keep], sizes[long_enough]
        if not len(sizes):
            return found
        high = low + low // 2
        while 2 * span <= high:
            # What reaches past a text's end holds its closing value and equals nothing.
            hashes, span = mixed(hashes, np.roll(hashes, -span)), 2 * span
        stretches = mixed(hashes, np.roll(hashes, span - high))
        # Two windows one period apart and the stretches in them fit into three periods.
        at, lags = minimizer_pairs(stretches, 2 * (low + 1) - high + 1)
        near = (lags > low) & (lags <= high)
        at, lags = places[at[near]], lags[near]
        order = np.lexsort((at, lags))
        at, lags = at[order], lags[order]
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(lags)) + 1):
            if len(part):
                extend(codes, at[part], int(lags[part[0]]), found)
        low = high


def search_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word count, runs and collapsed text of each text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    order = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.index(words.dictionary, "").as_py()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = order != blank
    firsts = np.concatenate([[0], np.cumsum(real)])[offsets]
    order, counts = order[real], np.diff(firsts)
    ends = firsts[1:] + np.arange(len(counts))
    codes = np.empty(len(order) + len(counts), np.int64)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[inside], codes[ends] = order, -1 - np.arange(len(counts))

    runs = sorted((start, period, end) for (start, end), period in find_runs(codes, ends).items())
    start, period, end = (np.array(runs, np.int64).reshape(-1, 3).T)
    owner = np.searchsorted(ends, start)
    first_word = firsts[:-1] + np.arange(len(counts))
    listed = pa.StructArray.from_arrays([pa.array(v) for v in (start - first_word[owner], end - start, period)],
                                        fields=list(RUN_TYPE.value_type))
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))])
    repeats = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats)[:-1][inside] == 0
    kept_ends = np.concatenate([[0], np.cumsum(kept)])[firsts]
    chosen = words.dictionary.take(pa.array(order[kept]))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), chosen), " ")
    return (pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed).cast(RUN_TYPE), collapsed)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are what ASCII white space parts, numbered from 0.  ``runs`` lists every
    run's start, length and period in words, by start, then period.  ``collapsed``
    joins by single spaces the words that no run repeats: of each run its first
    period stays, unless another run drops it.  A null or empty text has no words
    and an empty ``collapsed``.  Repeated rows stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *search_texts(batch.column("text"))],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
             "collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per text of ``periodic_runs``: the number of runs, the one that repeats most, and digests.

    The run with the greatest length per period leads, then the smallest start and
    period; its ``exponent_milli`` is a thousand times that ratio, rounded down.
    """
    ahead = """(a, b) -> CASE WHEN a.length * b.period <> b.length * a.period
                              THEN CASE WHEN a.length * b.period > b.length * a.period THEN -1 ELSE 1 END
                              WHEN a.start <> b.start THEN CASE WHEN a.start < b.start THEN -1 ELSE 1 END
                              WHEN a.period < b.period THEN -1 WHEN a.period > b.period THEN 1 ELSE 0 END"""
    top = F.expr(f"try_element_at(array_sort(runs, {ahead}), 1)")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("_top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"_top.{c}").alias(c)
                                                                  for c in ("start", "length", "period")],
        F.expr("_top.length * 1000 div _top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
