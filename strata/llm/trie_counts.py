"""Token counts under a unigram vocabulary, shared between words in a trie.

A unigram tokeniser splits a word into the pieces with the best total score.
The best score of a prefix doesn't depend on what follows.  The distinct words of
a slice of texts, sorted, form a trie: words that begin alike stand together.  It
is scored letter by letter, all its nodes of one depth at once, and each shared
prefix once; where a word ends, its token count is stored.  Texts are never
shuffled, and memory depends on the slice alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vocabulary import share_file, slices

WORD_START = "▁"
TRIE_DEPTH = 48  # longer words are rare and split on their own
# Stretches of letters are told apart by a 64-bit polynomial hash.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(TRIE_DEPTH, FACTOR)]), dtype=np.uint64)


def piece_scores(piece_file: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces by their rank (Zipf's law).

    The file orders pieces by frequency but holds merge ranks, not probabilities.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    size = vocabulary.get_piece_size()
    special = [i for i in range(size) if vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i)]
    total, first = math.log(math.log(size)), len(special)
    return {vocabulary.id_to_piece(i): -math.log(i - first + 2) - total for i in range(size) if i not in set(special)}


class UnigramPieces:
    """Best splits of words into a vocabulary's pieces."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # A character without a piece costs its bytes, each worse than any piece.
        self.byte_score = min(scores.values(), default=0.0) - 1.0
        pieces = np.array([*scores], np.str_)
        letters = pieces.view(np.uint32).reshape(len(pieces), -1).astype(np.uint64)
        hashes, lengths = np.zeros(len(pieces), np.uint64), np.char.str_len(pieces)
        for i in range(letters.shape[1]):
            hashes = np.where(i < lengths, hashes * FACTOR + letters[:, i], hashes)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.array([*scores.values()])[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two pieces share a hash")

    def piece_scores(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each hashed stretch of letters, minus infinity if it is no piece."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], -np.inf)

    def split_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token count and score of each of ``words``, which are distinct and not empty."""
        tokens, scores = np.zeros(len(words), np.int64), np.zeros(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for i in np.flatnonzero(sizes > TRIE_DEPTH):
            tokens[i], scores[i] = self.split_long(words[i])
        short = np.flatnonzero(sizes <= TRIE_DEPTH)
        if len(short):
            chosen = np.array([words[i] for i in short], np.str_)
            order = np.argsort(chosen)
            short = short[order]
            tokens[short], scores[short] = self.score_trie(chosen[order], sizes[short])
        return tokens, scores

    def score_trie(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for sorted words, by one pass over the depths of their trie."""
        letters = words.view(np.uint32).reshape(len(words), -1)
        apart = np.ones(letters.shape, bool)  # whether a word's beginning is new to the words before
        apart[1:] = np.logical_or.accumulate(letters[1:] != letters[:-1], axis=1)
        hashes = [np.zeros(len(words), np.uint64)]
        nodes, best, count = [np.zeros(len(words), np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
        tokens, scores = np.zeros(len(words), np.int64), np.zeros(len(words))
        for depth in range(1, letters.shape[1] + 1):
            letter = letters[:, depth - 1]
            hashes.append(hashes[-1] * FACTOR + letter)
            first = np.flatnonzero(apart[:, depth - 1] & (sizes >= depth))  # the first word of each node
            nodes.append(np.searchsorted(first, np.arange(len(words)), "right") - 1)
            width = 1 + sum((letter[first] >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000))
            above = nodes[depth - 1][first]
            top, used = best[depth - 1][above] + width * self.byte_score, count[depth - 1][above] + width
            for start in range(max(0, depth - self.longest), depth):
                piece = hashes[depth][first] - hashes[start][first] * POWERS[depth - start]
                above = nodes[start][first]
                total = best[start][above] + self.piece_scores(piece)
                better = total > top
                top, used = np.where(better, total, top), np.where(better, count[start][above] + 1, used)
            best.append(top)
            count.append(used)
            ended = np.flatnonzero(sizes == depth)
            tokens[ended], scores[ended] = used[nodes[depth][ended]], top[nodes[depth][ended]]
        return tokens, scores

    def split_long(self, word: str) -> tuple[int, float]:
        """The same for one long word, whose prefixes are hardly shared."""
        path = [(0, 0.0)]
        for end, letter in enumerate(word, 1):
            size = len(letter.encode())
            used, top = path[-1][0] + size, path[-1][1] + size * self.byte_score
            for start in range(max(0, end - self.longest), end):
                score = self.scores.get(word[start:end])
                if score is not None and path[start][1] + score > top:
                    used, top = path[start][0] + 1, path[start][1] + score
            path.append((used, top))
        return path[-1]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, tokens and total score of each text."""
        lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        real = np.fromiter(map(bool, distinct), bool, len(distinct))
        tokens, scores = np.zeros(len(distinct), np.int64), np.zeros(len(distinct))
        tokens[real], scores[real] = self.split_words([WORD_START + w for w in distinct if w])
        order = words.indices.to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
        sums = [np.bincount(owner, column[order], len(texts)) for column in (real, tokens, scores)]
        return sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2]


@lru_cache(maxsize=1)
def unigram_pieces(name: str) -> UnigramPieces:
    return UnigramPieces(piece_scores(SparkFiles.get(name)))


def unigram_token_counts(docs: DataFrame, piece_file: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``log_score`` of every row of ``docs``.

    A null or empty text has no words and no tokens.
    """
    name = share_file(docs.sparkSession, piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = unigram_pieces(name)
        for batch in slices(batches, "text"):
            words, tokens, scores = pieces.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(tokens), pa.array(scores)], ["doc_id", "n_words", "n_tokens", "log_score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_tokens long, log_score double")
