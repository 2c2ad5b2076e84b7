import zlib
from collections import Counter, defaultdict

import pytest

from cornerman.llm.sharding import shard_documents


def shards_of(spark, rows, shards, schema="doc_id long, text string"):
    return shard_documents(spark.createDataFrame(rows, schema), shards).collect()


@pytest.mark.parametrize("rows", [
    [(i, f"text {i}") for i in range(1003)],
    [(i, "copy" if i % 3 else f"text {i}") for i in range(2000)],
    [(i // 2, None if i % 5 == 0 else "é" * (i % 7)) for i in range(500)],
    [(1, "a")], [(None, None)] * 9,
])
def test_counts_are_equal_and_slots_gapless(spark, rows):
    found = shards_of(spark, rows, 8)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_stay_together_and_few_rows_move(spark):
    rows = [(i, f"text {i % 700}") for i in range(2100)]
    found = shards_of(spark, rows, 8)
    places = defaultdict(set)
    for r in found:
        places[r.text_crc32].add(r.shard)
    assert sum(len(p) == 1 for p in places.values()) > 600
    more = {r.doc_id: r.shard for r in shards_of(spark, rows, 9)}
    moved = sum(more[r.doc_id] != r.shard for r in found)
    assert moved < 0.5 * len(rows)


def test_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, shard int, size string, arc int"
    assert shards_of(spark, [], 4, schema) == []
    assert shards_of(spark, [(5, "x", 3, "s", 1)], 4, schema)[0].slot == 0
