import random
import re

import numpy as np

from cornerman.llm import decontaminate
from cornerman.llm.fm_index import FMIndex

WORDS = [f"t{i}" for i in range(30)] + ["É", "ß", "7"]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    owners = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            owners.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for window, names in owners.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        out[doc_id] = (len(words), len(hit), sorted(found), hit)
    return out


def made_up_tables():
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.choice([3, 5, 13, 14, 20, 45])))) for i in range(25)]
    items += [(100, None), (101, "  --"), (102, items[0][1]), (103, "t1, T1; t1 t1"), (3, "t5 t6 t7 t8")]
    docs = [(0, None), (1, ""), (2, "t1 t1 t1 t1 t1 t1"), (3, "x" * 3_000_000 + " " + items[5][1])]
    for i in range(4, 90):
        parts = [" ".join(rng.choices(WORDS + ["unknown"] * 20, k=rng.randrange(60))) for _ in range(3)]
        docs.append((i, "\n".join([parts[0], rng.choice(items)[1] or "", parts[1], rng.choice(items)[1] or "", parts[2]])))
    return docs, items


def check(spark):
    docs, items = made_up_tables()
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = brute_force(docs, items)
    assert len(found) == len(docs)
    for row in found:
        covered = {w for s in row.spans for w in range(s.first, s.last + 1)}
        assert (row.n_words, row.n_hit, row["items"], covered) == expected[row.doc_id]


def test_equals_search_of_every_window(spark):
    check(spark)


def test_benchmark_read_in_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 700)
    check(spark)


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a", "t1 t2", 1)], "doc_id string, text string, items int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.contamination(docs, none).collect()] == [("a", 2, 0, [], [])]
    assert decontaminate.contamination(docs.limit(0), none).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 5, 4000)
    symbols[-1] = 0
    index = FMIndex(symbols, 4)
    for length in (1, 2, 5):
        phrases = rng.integers(1, 5, (50, length))
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            places = [i for i in range(len(symbols) - length) if (symbols[i:i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == places
