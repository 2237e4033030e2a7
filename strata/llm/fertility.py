"""Quality rules on how public vocabularies split a text.

Natural text of a language needs a typical number of characters per token,
seldom falls back to single bytes, and spreads over many tokens.  A text's
measures are compared with bands of its language (or script, where the
language is unknown).  The bands are fences around the quartiles of all texts
of the group, so they fit any corpus and leave ordinary texts alone.  Plain
counts of words, symbols, repeated lines and repeated phrases come first.
"""

from __future__ import annotations

import math
import unicodedata
from base64 import b64decode
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vocabulary import CACHED_WORDS, share_file
from strata.sources.materialize import store

WHITE_SPACE, SYMBOLS = " \t\n\r\x0b\x0c", "#*$%&|<>"
PHRASE_WORDS = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
MEASURES = ("chars_per_piece", "chars_per_byte_token", "fallback_share", "entropy")
# Fences: so many interquartile ranges beyond the quartiles, and no closer
# than this distance (absolute), which keeps uniform groups from rejecting all.
FENCE_RANGES = 3.0
LEAST_WIDTH = {"chars_per_piece": 0.05, "chars_per_byte_token": 0.05, "fallback_share": 0.05, "entropy": 0.15}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Fertility:
    """Token counts per word of a sentence-piece and a byte-level vocabulary, remembered."""

    def __init__(self, piece_file: str, rank_file: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        with open(rank_file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.is_fallback = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.known: dict[bytes, tuple[bytes, int]] = {}

    def word(self, word: bytes) -> tuple[bytes, int]:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        text = word.decode()
        found = (np.array(self.pieces.encode(text), "<u2").tobytes(), len(self.bytes.encode_ordinary(" " + text)))
        self.known[word] = found
        return found

    def measure(self, words: list[bytes], chars: int) -> tuple[float, float, float, float]:
        """Characters per token of either vocabulary, share of byte tokens, and
        the tokens' entropy as a share of the most that so many can have."""
        known = self.known
        found = [known.get(w) or self.word(w) for w in words]
        ids = np.frombuffer(b"".join([f[0] for f in found]), "<u2")
        if not len(ids):
            return 0.0, 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        counts = counts[counts > 0] / len(ids)
        entropy = float(-(counts * np.log2(counts)).sum()) / max(1.0, math.log2(len(ids)))
        return chars / len(ids), chars / sum(f[1] for f in found), float(self.is_fallback[ids].mean()), entropy


@lru_cache(maxsize=1)
def fertility(piece_name: str, rank_name: str) -> Fertility:
    return Fertility(SparkFiles.get(piece_name), SparkFiles.get(rank_name))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a phrase of ``PHRASE_WORDS`` words found more than once."""
    phrases = list(zip(*[words[i:] for i in range(PHRASE_WORDS)]))
    if len(set(phrases)) == len(phrases):
        return 0
    counts = Counter(phrases)
    covered = total = 0
    for at, phrase in enumerate(phrases):
        if counts[phrase] > 1:
            total += at + PHRASE_WORDS - max(at, covered)
            covered = at + PHRASE_WORDS
    return total


def script(words: list[bytes]) -> str:
    """The script that most words start in, such as LATIN."""
    first = Counter(w.decode()[0] for w in words)
    names = Counter()
    for letter, n in first.items():
        if letter.isalpha():
            names[unicodedata.name(letter, "UNKNOWN").split()[0]] += n
    return min(names, key=lambda k: (-names[k], k)) if names else "NONE"


def measured_texts(docs: DataFrame, piece_file: str, rank_file: str) -> DataFrame:
    """Counts and vocabulary measures per row of ``docs``."""
    names = [share_file(docs.sparkSession, path) for path in (piece_file, rank_file)]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = fertility(*names)
        for batch in batches:
            out = []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                text = text or ""
                words = text.encode().split()
                chars = len(text) - sum(text.count(c) for c in WHITE_SPACE)
                lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
                out.append((len(words), chars, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)),
                            repeated_words(words), *vocabularies.measure(words, chars), lang or script(words)))
            columns = list(zip(*out)) or [()] * 10
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:5]],
                 *[pa.array(c, pa.float64()) for c in columns[5:9]], pa.array(columns[9], pa.string())],
                ["doc_id", *counts, *MEASURES, "language"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
                       ).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", "
                                    + ", ".join(f"{m} double" for m in MEASURES) + ", language string")


def fertility_rules(docs: DataFrame, piece_file: str, rank_file: str) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns the counts, ``base_failed`` (fewer than ten words, or over a fifth
    of them in repeated phrases), the vocabulary measures and ``kept``: passed,
    and every measure within its language's band.  A null or empty text has no
    words and fails.
    """
    texts = store(measured_texts(docs, piece_file, rank_file).withColumn("base_failed", F.expr(
        f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")))
    quartiles = texts.where("not base_failed").groupBy("language").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"_{m}") for m in MEASURES])
    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        width = F.greatest(FENCE_RANGES * (high - low), F.lit(LEAST_WIDTH[m]))
        inside &= F.col(m).between(low - width, high + width)
    return texts.join(quartiles, "language", "left").select(
        *texts.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
