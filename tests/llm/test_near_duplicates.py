"""Near-duplicate operators against brute force on small rows made for the test."""

from __future__ import annotations

import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from strata.llm import range_join
from strata.llm.components import connected_components
from strata.llm.groups import merge_labels
from strata.llm.passages import repeated_passages, tree_nodes, window_bounds
from strata.llm.range_join import cosine_near_duplicates
from strata.llm.simhash import drop_near_duplicates, simhash_near_duplicates
from strata.sources.materialize import SHUFFLE_CLEANUP, release, store

DOCS = "doc_id long, text string, lang string"


def smallest_reachable(ids, pairs):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def texts(seed=3, n=120):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    out = [(i, " ".join(draw.choices(words, k=draw.randint(5, 90)))) for i in range(n)]
    for i in range(n, n + 60):
        changed = draw.choice(out)[1].split()
        if i % 3:
            changed[draw.randrange(len(changed))] = "new"
        out.append((i, " ".join(changed)))
    return [*out, (900, None), (901, ""), (902, " \n "), (903, "one"), (904, "ONE"), (905, "É one"), (905, "É one")]


def slow_fingerprint(text):
    table = {chr(c): chr(c + 32) for c in range(65, 91)}
    words = "".join(table.get(c, c) for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rows = texts()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    ids = sorted(prints)
    want = smallest_reachable(ids, [(a, b) for a in ids for b in ids
                                    if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    docs = spark.createDataFrame([(*r, None) for r in rows], DOCS)
    got = simhash_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["fingerprint"] == f"{prints[row['doc_id']]:016x}"
        assert row["component_id"] == want[row["doc_id"]]
    kept = {r["doc_id"] for r in drop_near_duplicates(docs).collect()}
    assert kept == {i for i in ids if want[i] == i}


def test_simhash_of_an_empty_table(spark):
    assert simhash_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_merged_labels_are_the_smallest_fellow():
    labels = merge_labels(np.arange(6), np.array([5, 3, 1]), np.array([3, 4, 2]))
    assert labels.tolist() == [0, 1, 1, 3, 3, 3]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(150, 8))
    points = np.concatenate([points, points[:60] + rng.normal(size=(60, 8)) * 0.15, points[:5], 2 * points[5:9]])
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [None] * 8, "x"),
           (904, [float("inf")] * 8, "x")]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = smallest_reachable(range(len(rows)), [(a, b) for a, b in zip(*np.nonzero(near)) if a < b])
    got = cosine_near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node string"))
    for row in got.collect():
        i = row["vec_id"]
        links, root = (near[i].sum() - 1, want[i]) if i < 900 else (0, i)
        assert (row["n_links"], row["component_id"], row["kept"]) == (links, root, i == root)
    assert got.count() == len(rows) + len(odd)


def test_vectors_in_many_small_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(range_join, "CELL_ROWS", 20)
    monkeypatch.setattr(range_join, "BLOCK_VALUES", 64)
    test_vector_links_match_all_pairs(spark)


def test_vectors_are_dealt_without_copies():
    # Pivots so close together that every vector has neighbours in all cells.
    points = np.random.default_rng(3).normal(size=(500, 8))
    pivots = np.eye(8) * 0.01 + 1.0
    batch = pa.RecordBatch.from_pydict({"node": np.arange(500), "copies": np.ones(500, np.int64), "v": points.tolist()})
    dealt = range_join._dealt(pivots / np.linalg.norm(pivots, axis=1, keepdims=True), {i: 4 for i in range(8)})
    assert sorted(n for piece in dealt(iter([batch])) for n in piece["node"].to_pylist()) == list(range(500))


def test_vectors_of_an_empty_table(spark):
    assert cosine_near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_compact_windows_reach_to_the_nearest_smaller_hashes():
    draw = np.random.default_rng(1)
    for size, values, least in [(5, 3, 5), (9, 3, 3), (60, 4, 5), (200, 10**6, 5)]:
        hashes = draw.integers(1, values + 1, size).astype(np.uint64)
        expected = set()
        for centre in range(size):
            left = right = centre
            while left > 0 and hashes[left - 1] >= hashes[centre]:
                left -= 1
            while right < size - 1 and hashes[right + 1] >= hashes[centre]:
                right += 1
            inner = 0 < centre < size - 1 and hashes[centre - 1] == hashes[centre] == hashes[centre + 1]
            if right - left + 1 >= least and not inner:
                expected.add((max(left, centre - least + 1), centre, min(right, centre + least - 1)))
        nodes = tree_nodes(hashes, least)
        left, right = window_bounds(hashes, nodes, least)
        assert set(zip(left.tolist(), nodes.tolist(), right.tolist())) == expected


def test_passages_shared_by_texts_are_found(spark):
    draw = random.Random(9)

    def prose(n):
        return [f"t{draw.randrange(10**6)}" for _ in range(n)]

    shared = prose(60)
    changed = [*shared[:5], "other", *shared[6:]]
    rows = [(i, " ".join(prose(40) + shared + prose(30))) for i in range(12)]
    rows += [(20, " ".join(prose(10) + changed)), (21, " ".join(prose(200))), (22, " ".join(shared[:30] + prose(80))),
             (23, None), (24, ""), (30, rows[0][1]), (31, rows[0][1])]
    got = repeated_passages(spark.createDataFrame([(*r, None) for r in rows], DOCS)).collect()
    assert {r["doc_id"] for r in got} == {*range(12), 20, 30, 31}
    link = smallest_reachable({*range(12), 20, 30, 31}, [(r["doc_id"], r["other_id"]) for r in got])
    assert set(link.values()) == {0}
    for row in got:
        if not row["copy"] and row["doc_id"] < 12:
            assert row["start"] <= 46 and row["end"] >= 94


def test_separate_passages_of_a_pair_stay_apart(spark):
    draw = random.Random(4)
    header, footer, *own = [[f"t{draw.randrange(10**6)}" for _ in range(n)] for n in (60, 70, 200, 300)]
    rows = [(i, " ".join(header + middle + footer), None) for i, middle in enumerate(own)]
    got = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    found = sorted((r["doc_id"], r["start"], r["end"]) for r in got)
    exact = [(0, 0, 60), (0, 260, 330), (1, 0, 60), (1, 360, 430)]
    # A similar passage may take in a few words around the equal ones.
    assert len(found) == 4 and np.abs(np.array(found) - exact).max() <= 5


def test_passages_with_a_changed_word_are_found(spark):
    draw = random.Random(6)

    def words(n):
        return [f"t{draw.randrange(10**6)}" for _ in range(n)]

    texts = []
    for _ in range(1500):
        shared = words(50)
        for passage in (shared, [*shared[:12], "other", *shared[13:]]):
            texts.append(" ".join(words(20) + passage + words(20)))
    got = repeated_passages(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS))
    found = {r["doc_id"] for r in got.select("doc_id").distinct().collect()}
    assert len(set(range(len(texts))) - found) <= 4


def test_passages_that_only_some_of_the_linked_texts_share_are_whole(spark):
    draw = random.Random(8)

    def words(n):
        return [f"t{draw.randrange(10**6)}" for _ in range(n)]

    texts = []
    for _ in range(40):
        # Two of ten texts go on alike after the passage that all share.
        shared, more = words(50), words(12)
        texts += [shared + (more if i < 2 else []) + words(60) for i in range(10)]
    got = repeated_passages(spark.createDataFrame([(i, " ".join(t), None) for i, t in enumerate(texts)], DOCS)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(400)) and len({r["passage"] for r in got}) == 40
    for row in got:
        group, place = divmod(row["doc_id"], 10)
        assert row["other_id"] == 10 * group + (0 if place else 9)
        assert row["start"] == 0 and row["end"] >= (62 if place < 2 else 50)


def test_no_changed_passage_is_missed_and_ids_may_repeat(spark):
    draw = random.Random(5)

    def words(n):
        return [f"t{draw.randrange(10**6)}" for _ in range(n)]

    rows = []
    for i in range(300):
        shared = words(50)
        changed = [*shared[:i % 50], "other", *shared[i % 50 + 1:]]
        rows += [(i, " ".join(words(30) + passage + words(30)), None) for passage in (shared, changed)]
    got = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], r["other_id"]) for r in got) == [(i // 2, i // 2) for i in range(600)]


def test_missing_and_repeated_ids_when_dropping_near_duplicates(spark):
    draw = random.Random(2)
    one, two, three, four = (" ".join(f"t{draw.randrange(10**6)}" for _ in range(40)) for _ in range(4))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, three), (None, three), (1, four)]
    got = drop_near_duplicates(spark.createDataFrame([(*r, None) for r in rows], DOCS)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in got) == sorted([(one, 1), (two, None), (three, None), (four, 1)])


def test_copies_count_words_between_any_white_space(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(words[:49]) + "\n", "\t" + "\n\n".join(words) + " \n"]
    docs = spark.createDataFrame([(2 * i + j, t) for i, t in enumerate(texts) for j in (0, 1)], "doc_id long, text string")
    copies = repeated_passages(docs).where("copy").collect()
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in copies) == [(2, 0, 50), (3, 0, 50)]


def test_stored_rows_leave_no_shuffle_files_and_can_be_released(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        names = blocks.getAllFiles().mkString("\n").split("\n")
        return {n.rsplit("/", 1)[-1] for n in names if "/shuffle_" in n}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = store(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    for _ in range(50):
        if shuffles() <= before:
            break
        time.sleep(0.2)
    assert shuffles() <= before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert rows.count() == 100
    folder = Path(rows.inputFiles()[0].removeprefix("file:")).parent
    release(rows)
    assert not folder.exists()
