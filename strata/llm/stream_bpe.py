"""Byte-pair encoding and decoding of whole texts in constant working memory.

Whether a merge happens can depend on text to its right, but only so far: each
merge that interferes must rank before the one it disturbs.  The longest such
chain gives the merge list's sufficient lookahead.  The encoder keeps a short
buffer and emits every token that ends further than that from the text it has
not seen; such a token is the same whatever follows.  The decoder turns ids
into bytes and bytes into text as they come, holding back the bytes of an
unfinished character.

Texts are encoded in slices of bounded size, each distinct word of a slice once.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE, Model

from strata.llm.vocabulary import CACHED_WORDS, SLICE_BYTES, share_file, slices

LONG_WORD = 200
DECODED_IDS = 1 << 14


def read_rules(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def merge_list(model: dict) -> list[tuple[str, str]]:
    return [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str = "") -> int:
    """Most symbols to the right of a merge that can decide whether it happens.

    ``merges`` go from first to last rank.  Merge (a, b) is disturbed when b, or
    the part at b's right end at some earlier moment, has by then joined with its
    own right neighbour, whose making may have been disturbed in the same way.
    """
    reach: dict[str, int] = {}  # by left part: how far its merges so far look ahead
    inner: dict[str, int] = {}  # by token: the same for its right end before it was made
    most = 0
    for a, b in merges:
        edge = max(reach.get(b, 0), inner.get(b, 0))
        need = len(b.removesuffix(suffix)) + edge
        reach[a] = max(reach.get(a, 0), need)
        inner[a + b] = max(inner.get(a + b, 0), edge)
        most = max(most, need)
    return most


class StreamEncoder:
    """Encodes one pre-token fed in pieces; ``held`` never exceeds two windows.

    ``closing`` merges what ends a word.  Few words outgrow the window, so the
    model for text within a word is loaded at the first that does.
    """

    def __init__(self, path: str, closing: Model):
        model = read_rules(path)["model"]
        self.path, self.closing = path, closing
        self.lookahead = sufficient_lookahead(merge_list(model), model["end_of_word_suffix"] or "")
        self.window = 4 * max(self.lookahead, max(map(len, model["vocab"]), default=1))
        self.held = ""

    @cached_property
    def running(self) -> BPE:
        model = read_rules(self.path)["model"]
        return BPE(model["vocab"], merge_list(model))

    def feed(self, symbols: str) -> Iterator[int]:
        """Ids of the tokens that no later symbol can change."""
        for start in range(0, len(symbols), self.window):
            self.held += symbols[start:start + self.window]
            if len(self.held) <= self.window:
                continue
            # The last symbol may turn out to end the word, so it counts as unseen.
            done, stable = 0, len(self.held) - 1 - self.lookahead
            for token in self.running.tokenize(self.held[:-1]):
                if done + len(token.value) >= stable:
                    break
                done += len(token.value)
                yield token.id
            self.held = self.held[done:]

    def finish(self) -> Iterator[int]:
        """The remaining ids; the encoder is then ready for the next pre-token."""
        held, self.held = self.held, ""
        return (token.id for token in self.closing.tokenize(held))


class StreamDecoder:
    """Turns ids into text piece by piece, whatever the cuts between pieces.

    A vocabulary file with a byte-level decoder gives the bytes behind its
    symbols; one without any gives its tokens as written, parted by spaces.
    """

    def __init__(self, rules: dict, symbol_bytes: dict[str, int]):
        added = {t["id"]: t["content"] for t in rules["added_tokens"]}
        tokens = {i: t for t, i in rules["model"]["vocab"].items()} | added
        kind = (rules["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no decoding rule for {kind}")
        self.gap = b"" if kind else b" "
        pieces = [b""] * (max(tokens) + 1)
        for i, token in tokens.items():
            as_bytes = kind and all(c in symbol_bytes for c in token)
            pieces[i] = self.gap + (bytes(symbol_bytes[c] for c in token) if as_bytes else token.encode())
        self.pieces = pa.array(pieces, pa.binary())
        self.start()

    def start(self) -> None:
        self.first, self.state = True, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        if not len(ids):
            return ""
        found = self.pieces.take(pa.array(ids, pa.uint32())).buffers()[2].to_pybytes()
        if self.first:
            self.first, found = False, found[len(self.gap):]
        return self.state.decode(found)

    def finish(self) -> str:
        rest = self.state.decode(b"", True)
        self.start()
        return rest

    def decode(self, ids: np.ndarray) -> str:
        """The text of all ``ids``, from a bounded number at a time."""
        parts = [self.feed(ids[i:i + DECODED_IDS]) for i in range(0, len(ids), DECODED_IDS)]
        return "".join([*parts, self.finish()])


def byte_symbols() -> dict[str, int]:
    """The byte behind each symbol of the byte-level alphabet: printable Latin-1
    stands for itself, the other bytes follow from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Ids exactly as the ``tokenizers`` library gives them for a BPE file."""

    def __init__(self, path: str):
        rules = read_rules(path)
        self.rules = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.encoder = StreamEncoder(path, self.rules.model)
        self.symbols = {b: ord(c) for c, b in byte_symbols().items()}
        self.pattern = self.split_pattern(rules)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        if self.pre_tokens("a \n b") != self.pre_tokens("a") + self.pre_tokens("b"):
            raise ValueError("the vocabulary must drop white space")

    def pre_tokens(self, text: str) -> list[str]:
        rules = self.rules
        shown = rules.normalizer.normalize_str(text) if rules.normalizer else text
        return [part for part, _ in rules.pre_tokenizer.pre_tokenize_str(shown)]

    @staticmethod
    def split_pattern(rules: dict) -> regex.Pattern | None:
        """The file's pattern for pre-tokens, if its rules do no more to Latin words than lower-case and split them."""
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        changes = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        if changes == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
            if steps[0]["behavior"] == "Removed" and steps[0]["invert"] and not steps[1]["use_regex"]:
                return regex.compile(steps[0]["pattern"]["Regex"])
        return None

    def word_parts(self, word: str) -> list[str]:
        """``pre_tokens`` of one word, by a shorter way for printable Latin letters up to U+024F."""
        if self.pattern and word.isprintable() and (word.isascii() or max(word) < "\u0250"):
            parts = self.pattern.findall(word.lower())
            return parts if word.isascii() else [p.encode().decode("latin-1").translate(self.symbols) for p in parts]
        return self.pre_tokens(word)

    def part_ids(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            ids = [*self.encoder.feed(part), *self.encoder.finish()]
            known = np.array(ids, "<u4").tobytes()
            self.remember(self.parts, part, known)
        return known

    def word_ids(self, word: str) -> bytes:
        """Ids of a stretch of text without ASCII white space, as little-endian 32-bit numbers."""
        known = self.words.get(word)
        if known is None:
            if word in self.special:
                known = np.array([self.special[word]], "<u4").tobytes()
            else:
                known = b"".join(map(self.part_ids, self.word_parts(word)))
            self.remember(self.words, word, known)
        return known

    @staticmethod
    def remember(cache: dict[str, bytes], text: str, ids: bytes) -> None:
        if len(text) <= LONG_WORD:
            if len(cache) >= CACHED_WORDS:
                cache.clear()
            cache[text] = ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (one more entry than texts)."""
        texts = pc.fill_null(texts, "")
        for token in self.special:  # white space parts words and leaves no ids
            texts = pc.replace_substring(texts, token, f"\n{token}\n")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids = [self.word_ids(w) for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts = np.cumsum(sizes) - sizes
        order = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(firsts[order] - ends[:-1], lengths)
        places += np.arange(ends[-1])
        offsets = words.offsets.to_numpy()
        return np.frombuffer(b"".join(ids), "<u4")[places], ends[offsets - offsets[0]]


@lru_cache(maxsize=1)
def text_encoder(name: str) -> TextEncoder:
    """The worker's encoder for a file sent by ``share_file``."""
    return TextEncoder(SparkFiles.get(name))


@lru_cache(maxsize=1)
def text_decoder(name: str) -> StreamDecoder:
    """The worker's decoder for a file sent by ``share_file``."""
    return StreamDecoder(read_rules(SparkFiles.get(name)), byte_symbols())


def encode_texts(docs: DataFrame, bpe_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit numbers.  Special tokens written in a
    text get their own ids; none are added.  A null or empty text has no ids.
    Repeated rows stay; other columns are not read.
    """
    name = share_file(docs.sparkSession, bpe_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(name)
        for batch in slices(batches, "text", SLICE_BYTES // 2):
            ids, starts = encoder.encode(batch.column("text"))
            bounds = pa.py_buffer((starts * 4).astype("<i4"))
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, bounds, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(starts)), packed],
                                             ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary")


def decode_texts(encoded: DataFrame, bpe_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its ``ids``, special tokens included.

    ``ids`` are as ``encode_texts`` gives them; null ids give an empty text.  A
    column ``decoded`` that is already there is replaced.
    """
    name = share_file(encoded.sparkSession, bpe_file)
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = text_decoder(name)
        for batch in slices(batches, "ids", SLICE_BYTES // 2):
            texts = [decoder.decode(np.frombuffer(ids.as_buffer() or b"", "<u4")) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded string")
