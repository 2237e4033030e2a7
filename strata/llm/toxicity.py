"""Toxicity by nearest labelled examples, with calibrated scores and evidence.

Texts become sparse TF-IDF vectors over the terms (words and word beginnings)
that labelled toxic texts use significantly more often than clean ones; all
other words of a text count as one common term, so a single stray term in a
long text weighs little.  A text's nearest examples by exact cosine come from
an inverted index, which holds per term only the examples that have it, so
every significant term can be kept.  Examples lie in blocks of similar ones, and
the index knows each term's largest weight per block: blocks that can't reach the
nearest examples found so far are passed over.  Votes weighted by nearness are
mapped to probabilities measured on the examples themselves, each left out of
its own vote.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.materialize import store

# Labelled rows of each class the model is fitted on at most: those with the
# smallest hashes.  The index is sent to every executor, so this bounds it.
EXAMPLES_PER_CLASS = 5_000
# The least log-likelihood ratio of a term: about one chance in a million for a
# term that doesn't depend on the label.
LEAST_RATIO = 24.0
PREFIX_LENGTHS = (3, 4, 5, 6)
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
# More than sums of the same products in another order can differ by.
ROUNDING = 1e-9
CACHED_WORDS = 200_000
PUNCTUATION = ".,;:!?\"'()[]*"


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without punctuation around them."""
    text = (text or "").lower()
    for mark in PUNCTUATION:
        text = text.replace(mark, " ")
    return text.split()


def word_terms(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [f"={word}", *(word[:n] for n in PREFIX_LENGTHS if len(word) >= n)]


@dataclass
class TermVectors:
    """Turns texts into unit TF-IDF vectors over chosen terms; term 0 stands for all other words."""

    idf: dict[str, tuple[int, float]]
    # How words with any of the terms begin; all others are passed over.
    heads: set[str] = field(init=False)
    known: dict[str, list] = field(default_factory=dict)

    def __post_init__(self):
        self.heads = {t.removeprefix("=")[:PREFIX_LENGTHS[0]] for t in self.idf}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words, counts, first = words_of(text), Counter(), PREFIX_LENGTHS[0]
        others = 1 + len(words)
        for word in [w for w in words if w[:first] in self.heads]:
            terms = self.known.get(word)
            if terms is None:
                if len(self.known) >= CACHED_WORDS:
                    self.known.clear()
                terms = self.known[word] = [self.idf[t] for t in word_terms(word) if t in self.idf]
            if terms:
                counts.update(terms)
                others -= 1
        at = np.array([0, *(t for t, _ in counts)], np.int64)
        weight = np.array([1 + math.log(others), *((1 + math.log(n)) * w for (_, w), n in counts.items())])
        return at, weight / math.sqrt(float(weight @ weight))


@dataclass
class ExampleIndex:
    """Inverted index over labelled examples."""

    vectors: TermVectors
    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    prior: float
    # Examples by block, and each term's largest weight in each block.
    members: np.ndarray = None
    maxima: np.ndarray = None
    # Per term and block, from ``starts[term, block]`` to ``ends[term, block]``: places of
    # the examples that have the term, and its weights there.
    starts: np.ndarray = None
    ends: np.ndarray = None
    places: np.ndarray = None
    values: np.ndarray = None
    raw: np.ndarray = None
    calibrated: np.ndarray = None

    def build(self, examples: list[tuple[np.ndarray, np.ndarray]]) -> ExampleIndex:
        self.fill(examples)
        raw = np.array([self.vote(*self.nearest(*example, skip=i)) for i, example in enumerate(examples)])
        self.raw, self.calibrated = isotonic(raw, self.labels.astype(float), self.weights)
        return self

    def fill(self, examples: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Deal the examples to blocks by their weightiest term, and index them."""
        leading = [int(at[weight.argmax()]) for at, weight in examples]
        self.members = np.argsort(leading, kind="stable")
        block = np.empty(len(examples), np.int64)
        block[self.members] = np.arange(len(examples)) // BLOCK_EXAMPLES
        shape = (len(self.vectors.idf) + 1, int(block.max()) + 1)
        places = np.repeat(np.arange(len(examples)), [len(at) for at, _ in examples])
        cell = np.concatenate([at for at, _ in examples]) * shape[1] + block[places]
        values = np.concatenate([weight for _, weight in examples])
        self.maxima = np.zeros(shape)
        np.maximum.at(self.maxima.reshape(-1), cell, values)
        order = np.argsort(cell, kind="stable")
        limits = np.searchsorted(cell[order], np.arange(shape[0] * shape[1] + 1))
        self.starts, self.ends = limits[:-1].reshape(shape), limits[1:].reshape(shape)
        self.places, self.values = places[order], values[order]

    def nearest(self, at: np.ndarray, weight: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, the first places among equals."""
        bounds = weight @ self.maxima[at]
        blocks = np.argsort(-bounds, kind="stable")
        near, cosine, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while done < len(blocks):
            least = cosine[-1] - ROUNDING if len(near) == NEIGHBOURS else -np.inf
            some = blocks[done:done + step]
            some = some[bounds[some] >= least]
            if not len(some):
                break
            found, cosines = self.cosines(at, weight, some)
            closer = (cosines >= least) & (found != skip)
            near, cosine = np.concatenate([near, found[closer]]), np.concatenate([cosine, cosines[closer]])
            best = np.lexsort((near, -cosine))[:NEIGHBOURS]
            near, cosine, done, step = near[best], cosine[best], done + step, 4 * step
        return near, cosine

    def cosines(self, at: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all examples in ``blocks`` and their cosines."""
        cells = np.ix_(at, blocks)
        starts = self.starts[cells]
        sizes = self.ends[cells] - starts
        flat = sizes.reshape(-1)
        postings = np.repeat(starts.reshape(-1) - np.cumsum(flat) + flat, flat) + np.arange(flat.sum())
        sums = np.bincount(self.places[postings], self.values[postings] * np.repeat(weight, sizes.sum(1)), len(self.ids))
        inside = np.concatenate([self.members[b * BLOCK_EXAMPLES:(b + 1) * BLOCK_EXAMPLES] for b in blocks])
        return inside, sums[inside]

    def vote(self, places: np.ndarray, cosine: np.ndarray) -> float:
        """The toxic share of the votes of examples, by nearness; one vote goes to the average."""
        near = self.weights[places] / (0.01 + np.maximum(0.0, 1.0 - cosine))
        return float((near @ self.labels[places] + self.prior) / (near.sum() + 1.0))

    def score(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.raw, self.calibrated)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of ``x`` closest to ``y``, as points to interpolate."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # weight, mean, smallest and largest x
    for i in order:
        pools.append([weight[i], y[i], x[i], x[i]])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            w, m, _, hi = pools.pop()
            last = pools[-1]
            last[1] = (last[0] * last[1] + w * m) / (last[0] + w)
            last[0], last[3] = last[0] + w, hi
    return (np.array([v for p in pools for v in p[2:]]), np.array([p[1] for p in pools for _ in (0, 1)]))


def _term_counts(examples: DataFrame) -> DataFrame:
    """Documents per term and label, summed per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                counts[toxic.as_py()].update({t for w in set(words_of(text.as_py()))
                                              for t in word_terms(w)})
            for toxic, found in enumerate(counts):
                yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.string()),
                                                  "toxic": pa.array([n * toxic for n in found.values()], pa.int64()),
                                                  "clean": pa.array([n * (1 - toxic) for n in found.values()],
                                                                    pa.int64())})

    return (examples.mapInArrow(run, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit_examples(docs: DataFrame, labels: DataFrame) -> ExampleIndex | None:
    """Fit the index on ``labels`` (``doc_id``, ``toxic``) of texts in ``docs``.

    Rows with a null id or label are ignored.  None without examples.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = None
    for toxic in sizes:
        some = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_CLASS)
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        return None
    examples = store(docs.select("doc_id", "text").join(F.broadcast(store(chosen)), "doc_id"))
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if not totals:
        return None
    bad, good = totals.get(1, 0), totals.get(0, 0)

    def part(count, expected):
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    share = (F.col("toxic") + F.col("clean")) / F.lit(float(bad + good))
    ratio = 2 * (part(F.col("toxic"), bad * share) + part(F.col("clean"), good * share)
                 + part(bad - F.col("toxic"), bad * (1 - share)) + part(good - F.col("clean"), good * (1 - share)))
    terms = (_term_counts(examples).where(F.col("toxic") * good > F.col("clean") * bad)
             .withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
             .orderBy("term").select("term", "toxic", "clean").collect()) if bad and good else []
    idf = {r["term"]: (i + 1, 1 + math.log((1 + bad + good) / (1 + r["toxic"] + r["clean"])))
           for i, r in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TermVectors(idf)
        for batch in batches:
            found = [vectors(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([a for a, _ in found], pa.list_(pa.int64())),
                 pa.array([w for _, w in found], pa.list_(pa.float64()))], ["doc_id", "toxic", "terms", "weights"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sorted(examples.mapInArrow(run, f"doc_id {kind}, toxic int, terms array<long>, weights array<double>")
                  .collect(), key=lambda r: r["doc_id"])
    toxic = np.array([r["toxic"] for r in rows])
    weight = np.where(toxic == 1, sizes.get(1, 0) / max(bad, 1), sizes.get(0, 0) / max(good, 1))
    index = ExampleIndex(TermVectors(idf), np.array([r["doc_id"] for r in rows]), toxic, weight,
                         float(weight @ toxic / weight.sum()))
    return index.build([(np.array(r["terms"]), np.array(r["weights"])) for r in rows])


def toxicity_scores(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) from ``labels``.

    ``labelled`` holds the texts that the labels are about, ``docs`` by default.

    Returns ``doc_id``, ``score`` (the probability of being toxic) and
    ``evidence``: the nearest examples' ids, labels and cosines.  A null or
    empty text is scored like other texts without any of the terms; without
    labelled examples every score is 0.  Repeated rows get equal scores; of
    equally near examples those of smallest id vote.
    """
    index = fit_examples(docs if labelled is None else labelled, labels)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        seen: dict[bytes, tuple] = {}
        for batch in batches:
            scores, proofs = np.zeros(batch.num_rows), []
            for i, text in enumerate(batch.column("text")):
                if index is None:
                    proofs.append([])
                    continue
                at, weight = index.vectors(text.as_py())
                # Texts without any of the terms have one vector, and one answer.
                key = at.tobytes() + weight.tobytes() if len(at) == 1 else None
                if key not in seen or key is None:
                    near, cosine = index.nearest(at, weight)
                    seen[key] = (index.vote(near, cosine),
                                 [{"doc_id": int(index.ids[p]), "toxic": int(index.labels[p]), "cosine": float(c)}
                                  for p, c in zip(near[:3], cosine)])
                scores[i], proof = seen[key]
                proofs.append(proof)
            if index is not None:
                scores = index.score(scores)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(proofs, evidence)],
                                             ["doc_id", "score", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>")
