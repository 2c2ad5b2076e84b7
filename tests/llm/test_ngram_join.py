import random
import re
import time

import numpy as np
import pyarrow as pa

from cornerman.llm.ngram_join import COUNTER_BITS, _blocks, gram_sets, meeting_keys, ngram_duplicates
from cornerman.llm.stages import written

WORDS = [f"w{i}" for i in range(400)]


def brute_force(docs):
    """Sizes and components by comparing every pair of documents."""
    sets = {}
    for doc_id, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc_id] = ({tuple(words[i:i + 4]) for i in range(len(words) - 3)} if len(words) >= 4
                        else {tuple(words)} if words else set())
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {(d, len(sets[d]), component[d]) for d in sets}


def made_up_docs():
    """Families of edited copies of several lengths, a passage many share, and odd texts."""
    rng = random.Random(5)
    passage = " ".join(rng.choices(WORDS, k=60))
    texts = []
    for length in (5, 8, 12, 30, 110, 125, 150, 300, 700):
        for _ in range(3):
            base = rng.choices(WORDS, k=length)
            for edits in (0, 0, 1, 1, 2, 3, 5, 9):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = rng.choice(WORDS)
                texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(rng.choices(WORDS, k=rng.randrange(3, 40))) for _ in range(40)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "one two three", "One  two\x0bthree", "é É", "é é",
              "x" * 5_000_000, "x" * 5_000_000 + " y", " ".join(WORDS * 3000), " ".join(WORDS * 3000)]
    rng.shuffle(texts)
    return [(i * 7 - 50, t) for i, t in enumerate(texts)]


def test_equals_comparison_of_all_pairs(spark):
    docs = made_up_docs()
    found = ngram_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == brute_force(docs)
    assert len(found) == len(docs)


def test_large_family_is_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr("cornerman.llm.ngram_join.TILE_GRAMS", 500)
    docs = made_up_docs()
    found = ngram_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == brute_force(docs)


def test_ngrams_are_shuffled_only_into_their_blocks(spark):
    rows = spark.createDataFrame([(n, 2, [n, n + 1]) for n in range(6)], "id long, size int, grams array<long>")
    blocks = _blocks(rows, spark.createDataFrame([(1, 0), (2, 0), (5, 4)], "node long, component long"))
    assert sorted((r.family, r.low, r.high, r.id) for r in blocks.collect()) == [(0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 2), (4, 0, 0, 4), (4, 0, 0, 5)]
    assert "hashpartitioning" not in blocks._jdf.queryExecution().executedPlan().toString()


def test_written_rows_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(n).getName() for n in range(files.size()) if files.apply(n).getName().startswith("shuffle_")}
    before = shuffled()
    rows = written(spark.range(1000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 1000


def test_empty_table_and_extra_columns(spark):
    schema = "doc_id long, text string, id string, code int, node int, family string"
    assert ngram_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e", "x", 1, 1, "f"), (2, "a b c d e", None, None, None, None), (None, "a b c d e", "", 0, 0, "")]
    found = ngram_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1), (2, 2, 1)]


def test_similar_sets_meet():
    """Pairs as far apart as the bound allows, of every small size and some large ones."""
    rng = np.random.default_rng(7)
    frequency = rng.integers(0, 3, 1 << COUNTER_BITS).astype(np.int8)
    for percent in (80, 85):
        for size in [*range(5, 60), 64, 127, 300, 1000] * 20:
            union = rng.integers(0, 1 << 64, size, np.uint64)
            differ = size * (100 - percent) // 100
            only_first = rng.integers(0, differ + 1)
            a, b = np.sort(union[differ - only_first:]), np.sort(np.concatenate([union[:differ - only_first], union[differ:]]))
            if differ:
                assert len(np.intersect1d(meeting_keys(a, frequency, percent), meeting_keys(b, frequency, percent)))


def test_texts_that_share_short_phrases_do_not_meet():
    """Each made-up text ends with a phrase that only the next one has, so phrases alone would chain all of them."""
    phrases = [" ".join(f"phrase{i}-{k}" for k in range(8)) for i in range(101)]
    texts = [" ".join([phrases[i], *(f"own{i}-{k}" for k in range(100)), phrases[i + 1]]) for i in range(100)]
    frequency = np.zeros(1 << COUNTER_BITS, np.int8)
    keys = np.concatenate([meeting_keys(grams, frequency, 85) for grams in gram_sets(pa.array(texts), 4)])
    # A part may hold nothing but a phrase, yet rarely.
    assert len(keys) - len(np.unique(keys)) < 10
