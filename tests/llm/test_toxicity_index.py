"""The index of labelled examples finds the same neighbours as comparing with every example."""

import numpy as np
import pytest

from strata.llm import toxicity
from strata.llm.toxicity import NEIGHBOURS, ExampleIndex, TermVectors

TERMS = 40


def examples(rng: np.random.Generator, number: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors with term 0 and up to five others; every third repeats an earlier one."""
    out = []
    for i in range(number):
        if i % 3 == 2:
            out.append(out[rng.integers(len(out))])
            continue
        at = np.concatenate([[0], 1 + rng.choice(TERMS, rng.integers(6), replace=False)])
        weight = rng.random(len(at)) + 0.1
        out.append((at, weight / np.sqrt(weight @ weight)))
    return out


def index_of(vectors: list[tuple[np.ndarray, np.ndarray]]) -> ExampleIndex:
    number = len(vectors)
    index = ExampleIndex(TermVectors({f"t{i}": (i + 1, 1.0) for i in range(TERMS)}), np.arange(number),
                         np.arange(number) % 2, np.ones(number), 0.5)
    index.fill(vectors)
    return index


@pytest.mark.parametrize("number", [1, 14, 15, 16, 64, 65, 1500])
def test_neighbours_equal_those_of_all_examples(number):
    rng = np.random.default_rng(number)
    vectors = examples(rng, number)
    index = index_of(vectors)
    dense = np.zeros((number, TERMS + 1))
    for row, (at, weight) in zip(dense, vectors):
        row[at] = weight
    for turn, (at, weight) in enumerate(examples(rng, 60) + vectors[:20]):
        skip = turn if turn < number and turn % 2 else -1
        cosine = dense[:, at] @ weight
        if skip >= 0:
            cosine[skip] = -1.0
        best = np.lexsort((np.arange(number), -cosine.round(12)))[:min(NEIGHBOURS, number - (skip >= 0))]
        near, found = index.nearest(at, weight, skip)
        assert np.allclose(found, cosine[best]) and skip not in near
        assert np.allclose(cosine[near], found) and len(set(near)) == len(best)


def test_far_blocks_are_passed_over(monkeypatch):
    index, compared = index_of(examples(np.random.default_rng(5), 3000)), []
    plain = ExampleIndex.cosines
    monkeypatch.setattr(toxicity.ExampleIndex, "cosines",
                        lambda self, at, weight, blocks: compared.append(len(blocks)) or plain(self, at, weight, blocks))
    index.nearest(np.array([0, 7]), np.array([0.1, 0.995]))
    assert sum(compared) < index.maxima.shape[1] / 2
