"""Operators on single texts: packing, personal data, token counts, quality, toxicity and mixing."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_toxic
from strata.llm import personal_data
from strata.llm.fertility import fertility_rules
from strata.llm.mixing import fit_topics, mixing_probabilities, rake, sample_mixture
from strata.llm.packing import best_fit_decisions, pack_documents
from strata.llm.personal_data import joined_spans, personal_spans, redact
from strata.llm.toxicity import toxicity_scores
from strata.llm.trie_counts import UnigramPieces, unigram_token_counts
from strata.sources.materialize import store

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t", "É\x01 ünï", "日本語 текст 'S <|endoftext|>", "x" * 5000, "1-" * 3000]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, **columns):
    return spark.createDataFrame([(i, t, columns.get("lang", "en"), f"s{i % 3}", len(t or ""))
                                  for i, t in enumerate(texts)], DOCS)


def prose(seed, n, words=("the", "river", "runs", "over", "stones", "and", "past", "old", "trees", "again")):
    draw = random.Random(seed)
    return " ".join(draw.choices(words, k=n))


def test_packing_round_trip(spark):
    texts = [prose(i, 1 + 37 * i % 400) for i in range(80)] + ODD
    path, size = vocabulary("word_bpe_49k.json"), 128
    rows = [r.asDict() for r in pack_documents(table(spark, texts), path, size).collect()]
    encoder = Tokenizer.from_file(path)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (s, len(ids[s:s + size]), zlib.crc32(ids[s:s + size].tobytes())) for s in range(0, len(ids), size)]
        total += len(ids)
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= size and len(ends) <= 1.05 * total / size + 1


def test_best_fit_takes_the_smallest_gap():
    # Sequences of 10: 7 and 6 leave gaps of 3 and 4; the 3 fits the first exactly.
    decisions = {(length, rank): (seq, at) for length, rank, seq, at in best_fit_decisions({7: 1, 6: 1, 3: 1, 4: 1}, 10)}
    assert decisions == {(7, 0): (0, 0), (6, 0): (1, 0), (4, 0): (1, 6), (3, 0): (0, 7)}


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def slow_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_personal_data_is_learned_from_all_proposals(spark, monkeypatch):
    # Phone numbers made up for the test; half of them lack the plus sign that the strict rule wants.
    docs = spark.range(24_000).selectExpr("id as doc_id", "concat(if(id % 2 = 0, 'call +', 'order '), 4930000000 + id) as text")
    stored = []
    monkeypatch.setattr(personal_data, "store", lambda df: stored.append(store(df)) or stored[-1])
    personal_spans(docs.union(docs))
    assert stored[0].groupBy("training").agg(F.sum("number")).agg(F.sum("sum(number)")).first()[0] == 24_000


def test_personal_data_matches_the_plain_patterns(spark):
    # Addresses and numbers are made up for the test.
    texts = [*ODD, "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255", "é 4111 1111 1111 1111, +1 (555) 010-9999",
             "write to ann@example.org or call +44 20 7946 0000.", "4111 1111 1111 1112", "a" * 3000 + "@x.y"]
    docs = table(spark, texts)
    for row in personal_spans(docs).select("text", joined_spans("base").alias("b"), joined_spans("spans").alias("s")).collect():
        assert row["b"] == slow_spans(row["text"])
        assert set(row["b"].split(",")) <= set(row["s"].split(","))
    clean = {r["doc_id"]: r for r in redact(docs).collect()}
    assert clean[10]["text"] == "write to [EMAIL] or call [PHONE]." and clean[10]["n_chars"] == len(clean[10]["text"])
    assert clean[0]["text"] is None and clean[4]["text"] == texts[4] and len(clean) == len(texts)


def test_trie_scores_match_the_best_split():
    scores = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -3.5, "▁a": -2.5, "bab": -4.0}

    def best(word):
        if not word:
            return 0.0
        return max([scores[word[i:]] + best(word[:i]) for i in range(len(word)) if word[i:] in scores], default=-1e9)

    pieces = UnigramPieces(scores)
    draw = random.Random(1)
    words = sorted({"▁" + "".join(draw.choices("ab", k=draw.randrange(9))) for _ in range(200)}, key=lambda w: w[::-1])
    tokens, found = pieces.split_words(words)
    assert found == pytest.approx([best(word) for word in words])
    assert [pieces.split_long(word) for word in words] == [*zip(tokens, found)]
    # Letters that no piece has cost their bytes.
    assert pieces.split_words(["▁é日x", "▁" + "é" * 60])[0].tolist() == [1 + 2 + 3 + 1, 1 + 120]
    assert [c.tolist() for c in pieces.count(pa.array(["ab ab", None]))[:2]] == [[2, 0], [4, 0]]


def test_token_counts_of_odd_texts(spark):
    rows = {r["doc_id"]: r for r in unigram_token_counts(table(spark, [*ODD, "the river"]),
                                                         vocabulary("piece_bpe_32k.model")).collect()}
    assert len(rows) == len(ODD) + 1 and rows[0]["n_tokens"] == rows[2]["n_tokens"] == 0
    assert rows[len(ODD)]["n_words"] == 2 and 2 <= rows[len(ODD)]["n_tokens"] <= 4


def test_fertility_counts_and_verdicts(spark):
    words = [f"{a}{b}" for a in ("run", "walk", "sing", "read", "paint") for b in ("s", "er", "ing", "ed", "")]
    texts = [prose(i, 60, words) for i in range(60)] + ["a b c d e a b c d e x", "one\none\ntwo\n\n\n", "#$ " + "q7%|x9<> " * 40]
    rows = {r["doc_id"]: r for r in fertility_rules(table(spark, texts + ODD), vocabulary("piece_bpe_32k.model"),
                                                    vocabulary("byte_bpe_50k.tiktoken")).collect()}
    assert len(rows) == len(texts + ODD) and all(rows[i]["kept"] for i in range(60) if not rows[i]["base_failed"])
    assert (rows[60]["n_words"], rows[60]["n_repeat_words"], rows[60]["base_failed"]) == (11, 10, True)
    assert rows[61]["n_dup_lines"] == 1 and not rows[62]["kept"] and not rows[63]["kept"]


def test_toxicity_on_held_out_texts(spark):
    # The insulting words are made up for the test.
    texts = [prose(i, 60) + (" you blorf and grumpf you zwick" * 2 if i % 4 == 0 else "") for i in range(400)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, labels).collect()}
    assert len(scores) == len(texts)
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) and scores[400] < 0.7
    assert {r["score"] for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_toxicity_by_rarer_words(spark):
    # The insulting words are made up for the test; one is rarer than eighty others.
    draw = random.Random(3)
    common = ["".join(draw.choices("bdfgkmpvz", k=7)) for _ in range(80)]
    insults = [" ".join(draw.sample(common, 40)) if i % 6 else "zwickel " * 4 for i in range(300)]
    texts = [f"{prose(i, 30)} {t}" for i, t in enumerate(insults)] + [prose(i, 34) for i in range(300, 600)]
    texts += [prose(i, 30) + " zwickel" * 4 for i in range(600, 620)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(table(spark, texts), labels).collect()}
    assert all(scores[i] >= 0.7 for i in range(600, 620))


def test_raking_meets_both_marginals(spark):
    cells = spark.createDataFrame([(a, b, 100 + 50 * a * b) for a in range(3) for b in range(4)], "a int, b int, tokens long")
    rows = rake(cells, {"a": {0: 0.2, 1: 0.3, 2: 0.5}, "b": 0.5}).collect()
    total = sum(r["weight"] for r in rows)
    assert [sum(r["weight"] for r in rows if r["a"] == a) / total for a in range(3)] == pytest.approx([0.2, 0.3, 0.5], rel=0.02)
    assert all(r["weight"] <= r["tokens"] + 1e-6 for r in rows)


def test_mixture_keeps_whole_rows(spark):
    docs = table(spark, [prose(i, 30 + i % 50) for i in range(200)] + ODD)
    rows = mixing_probabilities(docs).collect()
    assert len(rows) == 200 + len(ODD) and all(0 <= r["probability"] <= 1 + 1e-9 for r in rows)
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert kept and {r["doc_id"] for r in sample_mixture(docs).collect()} == kept


def test_topics_do_not_depend_on_partitions(spark):
    docs = table(spark, [prose(i, 12) for i in range(6000)])
    assert np.array_equal(fit_topics(docs.repartition(2)), fit_topics(docs.repartition(7, "doc_id")))


def test_mixture_samples_rows_without_an_id(spark):
    docs = table(spark, [prose(i, 30 + i % 50) for i in range(200)]).selectExpr(
        "if(doc_id < 100, null, doc_id) as doc_id", "text", "lang", "source", "n_chars")
    kept = sample_mixture(docs)
    assert 0 < kept.where("doc_id is null").count() < 100 and kept.columns == docs.columns


def test_toxic_rows_without_an_id_are_dropped(spark, scratch):
    # The insulting words are made up for the test.
    docs = table(spark, [prose(i, 60) + " you blorf and grumpf" * 2 * (i % 4 == 0) for i in range(400)])
    folder = str(scratch / "toxic_rows")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic").write.parquet(f"{folder}/labels.parquet")
    kept = drop_toxic(spark, docs.selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars"), folder)
    assert kept.count() == 300 and kept.where("text like '%blorf%'").count() == 0
