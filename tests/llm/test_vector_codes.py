import hashlib
import random
from collections import Counter

import numpy as np

from cornerman.llm import vector_codes
from cornerman.llm.vector_codes import compress
from cornerman.llm.whole_vectors import LARGEST

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int, error double"


def made_up_vectors(count=400, width=16):
    """Vectors near a few centres, with copies, huge numbers and vectors that cannot be coded."""
    rng = random.Random(9)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(20)]
    rows = [[x + rng.gauss(0, 0.1) for x in rng.choice(centres)] for _ in range(count)]
    rows += [rows[0], rows[0], [0.0] * width, [3e38] * width, None, [None] * width, [float("nan")] * width, [float("-inf")] + [0.0] * (width - 1)]
    rng.shuffle(rows)
    return [(i * 3, v, rng.choice([None, 1, 2]), "x", 0, 0.0) for i, v in enumerate(rows)]


def brute_force(rows, parts, entries, rounds):
    """Every vector compared with every entry, in plain Python."""
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if vector is not None and all(x is not None and abs(x) < float("inf") for x in vector):
            whole = [int(max(-LARGEST, min(LARGEST, np.floor(float(np.float32(x)) * 4096)))) for x in vector]
            step = len(whole) // parts
            kept[vec_id] = label, [whole[p * step:p * step + step] for p in range(parts)]
    books = [[kept[i][1][p] for i in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b)**2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            chosen = {}
            for _, vector in kept.values():
                chosen.setdefault(nearest(vector[p], books[p])[1], []).append(vector[p])
            books[p] = [[sum(c) // len(c) for c in zip(*chosen[k])] if k in chosen else e for k, e in enumerate(books[p])]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, (_, v) in kept.items()}
    labels = Counter()
    for i, f in found.items():
        labels[kept[i][0]] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), labels[kept[i][0]], digest) for i, f in found.items()}


def test_equals_comparison_with_all_entries(spark):
    rows = made_up_vectors()
    found = compress(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_force(rows, vector_codes.PARTS, vector_codes.ENTRIES, vector_codes.ROUNDS)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_full_memory_starts_anew(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "MEMO_CELLS", 7)
    rows = made_up_vectors(60)
    found = compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=4, rounds=2).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 2, 4, 2)


def test_few_rows(spark):
    assert compress(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [1.0, 2.0], None, "", 0, 0.0), (5, [1.0, 2.0, 3.0], 1, "", 0, 0.0), (5, [1.0, 2.0, 3.0], 1, "", 0, 0.0)]
    found = compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (5, 0), (5, 0)]
