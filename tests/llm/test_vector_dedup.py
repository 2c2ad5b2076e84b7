import math

import numpy as np

from cornerman.llm import vector_dedup


def brute_force(rows):
    usable = {i: np.array(v, float) for i, v, l in rows
              if v and l is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    labels = {i: l for i, _, l in rows}
    links, component = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for a in usable:
        for b in usable:
            x, y = usable[a], usable[b]
            if a < b and labels[a] == labels[b] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                links[a] += 1
                links[b] += 1
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {(i, links[i], component[i], component[i] == i) for i in links}


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART_VECTORS", 40)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0, 0.05, 0.1, 0.15, 0.2, 0.3)] + [centres[0]] * 30 + [3 * centres[1]]
    rows = [(int(i) - 9, [float(np.float32(x)) for x in v], int(i % 2) if i < 200 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0], [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_blocks_are_bounded_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART_VECTORS", 40)
    monkeypatch.setattr(vector_dedup, "PART_QUERIES", 60)
    original = vector_dedup._compare

    def checked(*settings):
        compare = original(*settings)

        def bounded(block):
            assert len(block) <= 200, "a block holds the vectors of a whole list"
            return compare(block)
        return bounded

    monkeypatch.setattr(vector_dedup, "_compare", checked)
    rng = np.random.default_rng(3)
    # One direction and its surroundings: every vector probes nearly every list.
    vectors = rng.normal(size=16) + rng.normal(size=(600, 16)) * 0.12
    rows = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(vectors)]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_empty_table(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int, list int")).count() == 0
