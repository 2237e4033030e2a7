"""Conversation tries, periodic runs and the streaming encoder against plain versions of themselves."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm.periodic_runs import periodic_runs, search_texts, summarize_runs
from strata.llm.prefix_trie import gather_turns, prefix_trie
from strata.llm.stream_bpe import StreamDecoder, TextEncoder, byte_symbols, decode_texts, encode_texts, sufficient_lookahead

WORD_BPE = "word_bpe_49k.json"
TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_trie(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns or []) + 1):
            members[tuple((turns or [])[:depth])].append((conv_id, len(turns or [])))
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode().split())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    smallest = {node: min(c for c, _ in found) for node, found in members.items()}
    return sorted((smallest[node], len(node), smallest[node[:-1]] if node else None, len(found), children[node],
                   leaves[node], saved[node], hashlib.sha256(",".join(
                       str(c) for c, size in sorted(found) if size == len(node)).encode()).hexdigest())
                  for node, found in members.items())


@pytest.mark.parametrize("turns,copies", [(1, 1), (5, 3), (1 << 18, 1 << 14)])
def test_trie_equals_plain_grouping(spark, turns, copies):
    # Made-up turns: few different ones, so that beginnings are shared and conversations repeat.
    draw = random.Random(turns)
    said = [("user", "hello there"), ("user", ""), ("assistant", "yes  of\tcourse"), ("", "yes of course")]
    conversations = [(i, draw.choices(said, k=draw.choice([0, 1, 1, 2, 3, 6]))) for i in range(300)]
    conversations += [(1000 + i, [said[0]]) for i in range(100)] + [(5000, None), (5001, said * 40)]
    rows = spark.createDataFrame(conversations, TURNS)
    assert sorted(map(tuple, prefix_trie(rows, turns, copies).collect())) == plain_trie(conversations)


def test_trie_of_odd_tables(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (2, None, "a", ""), (None, 1, None, "y"), (2, None, "a", "")]
    gathered = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gathered.collect()} == {
        1: [("a", ""), ("b", "x")], 2: [("a", ""), ("a", "")], None: [("", "y")]}
    nodes = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie(gathered).collect()}
    assert nodes == {(1, 0): 3, (1, 1): 2, (1, 2): 1, (2, 2): 1, (None, 1): 1}
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    runs = sorted((start, period, end) for (start, end), period in found.items())
    repeated = {i for start, period, end in runs for i in range(start + period, end)}
    return ([{"start": s, "length": e - s, "period": p} for s, p, e in runs],
            " ".join(w for i, w in enumerate(words) if i not in repeated))


def looping_texts(seed, n):
    draw = random.Random(seed)
    for _ in range(n):
        letters = draw.choice([1, 2, 3, 5, 50])
        words = [str(draw.randrange(letters)) for _ in range(draw.choice([0, 5, 23, 24, 100, 500]))]
        for _ in range(draw.randrange(4)):
            period = draw.randrange(1, 60)
            root = [str(draw.randrange(letters)) for _ in range(period)]
            at = draw.randrange(len(words) + 1)
            words[at:at] = [root[i % period] for i in range(int(period * draw.uniform(2.5, 7)))]
        yield draw.choice(["", " ", "\n"]) + draw.choice([" ", "\t\n"]).join(words)


def test_runs_equal_a_scan_of_every_period():
    texts = [*looping_texts(3, 200), None, "", " \n", "a " * 24, "a " * 23, "  " * 30]
    counts, runs, collapsed = (column.to_pylist() for column in search_texts(pa.array(texts)))
    assert sum(map(len, runs)) > 50
    for text, count, found, kept in zip(texts, counts, runs, collapsed):
        words = [w.decode() for w in (text or "").encode().split()]
        assert (count, (found, kept)) == (len(words), plain_runs(words))


def test_runs_of_a_fibonacci_word():
    last, word = "a", "ab"
    while len(word) < 1500:
        last, word = word, word + last
    _, runs, collapsed = search_texts(pa.array([" ".join(word)]))
    assert (runs[0].as_py(), collapsed[0].as_py()) == plain_runs(list(word))


def test_run_summary(spark):
    texts = [(1, "x " * 30 + "y z " * 12 + "y"), (2, None), (2, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in summarize_runs(periodic_runs(docs)).collect()}
    assert tuple(rows[1])[:6] == (1, 2, 0, 30, 1, 30000)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,30,1\n30,25,2\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"x y z").hexdigest()
    assert tuple(rows[2])[:6] == (2, 0, None, None, None, None)
    assert rows[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert summarize_runs(periodic_runs(docs.limit(0))).collect() == []


def odd_texts():
    draw = random.Random(8)
    yield from ["", " \n\t", "É\x01 ünï", "日本語 текст 'S <|endoftext|>x<|startoftext|>", "<|endoftext", "ΟΔΥΣΣΕΥΣ İstanbul",
                "e ́a <|endoftext|>́", "x" * 5000, "1-" * 3000]
    for size in (100, 3000, 20000):  # words far longer than the encoder's window
        yield "".join(draw.choices("aeiontrsl", k=size))
        yield "".join(draw.choices(["ing", "ation", "the", "er", "un", "é", "ß"], k=size // 3))
        yield "".join(chr(draw.choice([draw.randrange(0x4E00, 0x9000), draw.randrange(0x20, 0x3000)]))
                      for _ in range(size // 3))


def test_codec_equals_the_library(spark):
    path, texts = vocabulary(WORD_BPE), [*odd_texts()]
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-1, None)], "doc_id long, text string")
    rows = decode_texts(encode_texts(docs.withColumn("ids", docs["text"]), path), path).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] if row["doc_id"] >= 0 else "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), path).collect() == []


def test_encoder_holds_little_and_ignores_cuts():
    encoder = TextEncoder(vocabulary(WORD_BPE)).encoder
    draw = random.Random(2)
    word = "".join(draw.choices("aeiontrsl", k=30000))
    whole = [t.id for t in encoder.closing.tokenize(word)]
    for most in (1, 50, 5000):
        ids, at = [], 0
        while at < len(word):
            size = draw.randint(1, most)
            ids += encoder.feed(word[at:at + size])
            assert len(encoder.held) <= encoder.window
            at += size
        assert ids + [*encoder.finish()] == whole


def test_lookahead_follows_chains_of_earlier_merges():
    assert sufficient_lookahead([("a", "b")]) == 1
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1


def test_decoder_joins_bytes_of_cut_characters():
    rules = {"added_tokens": [{"id": 2, "content": "<end>"}], "decoder": {"type": "ByteLevel"},
             "model": {"vocab": {"Ġæ": 0, "Ĺ¥": 1}}}
    decoder = StreamDecoder(rules, byte_symbols())
    assert [decoder.feed([0]), decoder.feed([1]), decoder.feed([2, 0]), decoder.finish()] == [" ", "日", "<end> ", "�"]
