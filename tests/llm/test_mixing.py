import random
from collections import defaultdict

import numpy as np
import pytest

from cornerman.llm import mixing


def expected_targets(sizes):
    """Share by weight, cap, and share again what is over."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = total - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        target = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if target[s] > 3 * sizes[s]]
        if not over:
            return target | fixed
        fixed |= {s: 3 * sizes[s] for s in over}


def made_up_docs(count):
    rng = random.Random(2)
    names = ["a", "b", "c", "É", "z", None, "hot", "hot", "hot", "hot"]
    docs = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 20 % 3000)), rng.choice(names)) for i in range(count)]
    return docs + [(count, None, "a"), (count + 1, "", "silent"), (count + 2, "w w", "tiny"), (7, "w w w", "b")]


@pytest.mark.parametrize("block", [4096, 50])
def test_words_meet_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    docs = made_up_docs(3000)
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    found = mixing.mix(df).collect()
    assert sorted(r.doc_id for r in found) == sorted(d[0] for d in docs)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
    assert all(r.source_size == sizes[r.source] for r in found)
    assert targets == pytest.approx(expected_targets(sizes))
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= max(2, 0.001 * targets[s])
    again = mixing.mix(df.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_flight_keeps_both_sums():
    rng = np.random.default_rng(4)
    sizes = rng.integers(0, 500, 900).astype(float)
    p = mixing.fly(np.full(900, 0.37), sizes, rng.random(900))
    assert ((p > 0) & (p < 1)).sum() <= 2
    assert p.sum() == pytest.approx(0.37 * 900) and p @ sizes == pytest.approx(0.37 * sizes.sum())


def test_flight_is_fair():
    rng = np.random.default_rng(4)
    sizes = np.array([1.0, 5, 9, 20, 3, 3, 3, 8])
    mean = np.mean([mixing.fly(np.full(8, 0.3), sizes, rng.random(8)) for _ in range(4000)], axis=0)
    assert np.abs(mean - 0.3).max() < 0.03


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string, size int, p int")).count() == 0
