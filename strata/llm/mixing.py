"""Mix sources, languages and topics to target shares of tokens.

Tokens are summed per cell (source, language, topic).  Iterative proportional
fitting scales the cells to each target marginal in turn until all of them
hold, never above a cell's own tokens.  The share of its tokens that a cell is
left with is the probability with which its documents are sampled, so the
sample's expected tokens have the target marginals without repeating a
document.  Its size is the largest that every single marginal allows.  Only
per-cell sums are moved while fitting, never documents.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from strata.llm.groups import free_name
from strata.sources.materialize import store, store_keyed

DIMENSIONS = ("source", "lang", "topic")
# Shares of the documents' own token shares to these powers: below 1, large
# groups weigh less and small ones more.
TEMPERED = {"source": 0.8, "lang": 0.8, "topic": 0.9}
# Tokens to take, as a share of the largest sample that every single marginal
# allows; the rest leaves room for cells that several marginals draw on.
SAMPLE_SIZE = 0.9
TOLERANCE = 0.005
MOST_SWEEPS = 40
# Topics are clusters of word use, fitted on all texts.
TOPICS = 4
TOPIC_STEPS = 12
BUCKETS = 512
# Word use is summed in whole numbers of this fraction, so sums don't depend on their order.
UNITS = 1 << 14
_word = re.compile(r"[^\W\d_]{4,}")


def word_use(text: str | None) -> np.ndarray:
    """A text's words, hashed into buckets, damped and scaled to length 1."""
    counts = Counter(_word.findall((text or "").lower()))
    at = np.fromiter((zlib.crc32(w.encode()) % BUCKETS for w in counts), np.int64, len(counts))
    vector = np.sqrt(np.bincount(at, np.fromiter(counts.values(), float, len(counts)), BUCKETS))
    return vector / max(np.linalg.norm(vector), 1e-12)


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uses = (np.rint(word_use(t.as_py()) * UNITS).astype("<i2") for t in batch.column("text"))
        yield pa.RecordBatch.from_pydict({"v": pa.array([u.tobytes() for u in uses if u.any()], pa.binary())})


def _points(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<i2").reshape(-1, BUCKETS).astype(np.int64)


def fit_topics(docs: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of spherical k-means over all texts, whatever their order and partitions."""
    uses = store(docs.select("text").mapInArrow(_word_uses, "v binary")).withColumn("h", F.xxhash64("v"))
    # The first centres are different texts, picked by hash.
    picked = [r["h"] for r in uses.select("h").distinct().orderBy("h").limit(topics).collect()]
    if not picked:
        return np.zeros((1, BUCKETS))
    first = uses.where(F.col("h").isin(picked)).dropDuplicates(["h"]).orderBy("h").collect()
    centres = _points([r["v"] for r in first]) / UNITS
    for _ in range(TOPIC_STEPS):
        def run(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centres), BUCKETS), np.int64)
            for batch in batches:
                points = _points(batch.column("v").to_pylist())
                nearest = (points @ centres.T).argmax(1)
                for k in range(len(centres)):
                    sums[k] += points[nearest == k].sum(0)
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(sums.size)), "n": pa.array(sums.ravel())})

        sums = np.zeros(centres.size)
        for row in uses.select("v").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
            sums[row["at"]] = row["n"]
        sums = sums.reshape(centres.shape)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def measured_documents(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokens`` (words) and ``topic`` per document."""
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            use = np.array([word_use(t) for t in texts]).reshape(-1, BUCKETS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len((t or "").split()) for t in texts], pa.int64()),
                 pa.array((use @ centres.T).argmax(1).astype(np.int32))],
                ["doc_id", "source", "lang", "tokens", "topic"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        run, f"doc_id {kinds['doc_id']}, source {kinds['source']}, lang {kinds['lang']}, tokens long, topic int")


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping], tolerance: float = TOLERANCE) -> DataFrame:
    """Scale ``tokens`` per cell to the target marginals; adds ``weight`` (tokens to take).

    ``cells`` has one row per combination with tokens.  ``targets`` gives per
    column either a power, applied to the column's own token shares, or shares
    per value (missing values get none).  Fitting ends when every marginal is
    within ``tolerance`` of its target, relatively, or when sweeps no longer
    help because the cells' own tokens can't meet all targets.
    """
    cells = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        if isinstance(target, Mapping):
            share = F.coalesce(*[F.when(F.col(column) == k, F.lit(float(v))) for k, v in target.items()], F.lit(0.0))
        else:
            share = F.pow(F.sum("weight").over(Window.partitionBy(column)), F.lit(target))
        cells = cells.withColumn(f"_{column}", share)
    cells, sizes, last = store(cells), [], float("inf")
    for column in targets:
        # The wanted tokens per value, for the largest sample that has enough of each.
        groups = cells.groupBy(column).agg(F.first(f"_{column}").alias("s"), F.sum("weight").alias("w"))
        total, size = groups.agg(F.sum("s"), F.min(F.when(F.col("s") > 0, F.col("w") / F.col("s")))).first()
        sizes.append((total or 0.0) * (size or 0.0))
        cells = cells.withColumn(f"_{column}", F.col(f"_{column}") / F.lit(total or 1.0))
    for column in targets:
        cells = cells.withColumn(f"_{column}", F.col(f"_{column}") * F.lit(SAMPLE_SIZE * min(sizes)))
    off = F.lit(0.0)
    for _ in range(MOST_SWEEPS):
        for column in targets:
            wanted = F.col(f"_{column}")
            cells = cells.withColumn("_sum", F.sum("weight").over(Window.partitionBy(column)))
            off = F.greatest(off, F.abs(F.col("_sum") / F.greatest(wanted, F.lit(1e-9)) - 1))
            cells = cells.withColumn("_off", off).withColumn("weight", F.when(F.col("_sum") > 0, F.least(
                F.col("tokens"), F.col("weight") * wanted / F.col("_sum"))).otherwise(0.0))
            off = F.col("_off")
        seen = Observation(f"raking_{uuid.uuid4().hex}")
        cells, off = store(cells.observe(seen, F.max(F.when(F.col("weight") > 0, F.col("_off"))).alias("off"))), F.lit(0.0)
        now = seen.get["off"] or 0.0
        if now <= tolerance or now > 0.95 * last:
            break
        last = now
    return cells.drop("_sum", "_off", *[f"_{c}" for c in targets])


def mixing_probabilities(docs: DataFrame, targets: Mapping[str, float | Mapping] = TEMPERED,
                         seed: int = 11, draw_by: str = "doc_id") -> DataFrame:
    """Sampling probability and decision of every row of ``docs``.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens``, ``weight``
    (the tokens to take from the cell), ``probability`` and ``kept``.  Null
    sources and languages are groups of their own.  Texts without words carry
    no tokens and are not sampled.  The draw depends on ``draw_by`` and ``seed``
    alone, so repeated rows stay or go together.
    """
    measured = store(measured_documents(docs, fit_topics(docs)))
    cells = rake(measured.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), targets)
    factors = cells.select(*[F.col(c).alias(f"_{c}") for c in DIMENSIONS], "weight",
                           (F.col("weight") / F.col("tokens")).alias("probability"))
    same = [measured[c].eqNullSafe(factors[f"_{c}"]) for c in DIMENSIONS]
    draw = F.pmod(F.xxhash64(F.lit(seed), "_draw"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    probability = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return measured.withColumn("_draw", F.col(draw_by)).join(factors, same[0] & same[1] & same[2], "left").select(
        "doc_id", *DIMENSIONS, "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        probability.alias("probability"), (draw < probability).alias("kept"))


def sample_mixture(docs: DataFrame, targets: Mapping[str, float | Mapping] = TEMPERED, seed: int = 11) -> DataFrame:
    """The sampled rows of ``docs``, whole; rows without an id are drawn by their text."""
    row = free_name(docs, "_row")
    rows = store_keyed(docs, row)
    drawn = F.coalesce("doc_id", F.xxhash64("text").cast(docs.schema["doc_id"].dataType)).alias("id")
    kept = mixing_probabilities(rows.withColumn("doc_id", F.struct(drawn, row)), targets, seed, "doc_id.id")
    return rows.join(kept.where("kept").select(f"doc_id.{row}"), row, "left_semi").drop(row)
