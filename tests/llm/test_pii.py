import hashlib
import re

from pyspark.sql import functions as F

from cornerman.llm.pii import LIKELY, find_identifiers, strict_spans


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict(text):
    """Spans by the plain formats: leftmost matches, invalid ones dropped."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in rules.items()}


# Every identifier here is made up for the test.
TEXTS = [None, "", "a@b.c_d@e.f.g x@y @z.com a@b..c -@-.- é.ü@x.de", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.0003.255 0000000255.1.1.1 9.9.9",
         "4539 1488 0343 6467, 4539-1488-0343-6467 4 539148803436467 45391488034364670 4539  148803436467 0000000000000",
         "+1 (040) 555-0631 +12 +123456789 +1234567890123456 ++49 30 1234567. +49-30", "😀 é +49 30 1234567 😀 a@b.de 10.0.0.1",
         "7" * 3000, "a" * 3000 + "@", "1-" * 2000, "x@a.b " * 300]


def test_strict_spans_equal_plain_formats(spark):
    rows = find_identifiers(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        spans = strict(TEXTS[row.doc_id] or "")
        base = ",".join(s for kind in spans.values() for s in kind)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(s) for s in spans.values()]
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))


def test_context_adds_identifiers_of_other_formats(spark):
    # Made-up numbers: most carry a country code, the last one does not.
    texts = [f"please call me on +49 30 12345{i:03d}, thanks" for i in range(30)] + ["please call me on 030 1234567, thanks"]
    texts += [f"chapter number {i} of the book" for i in range(30)]
    rows = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), id="id").collect()
    spans = {r.id: r.spans for r in rows}
    assert spans[30] == "phone:18:29" and not any(spans[i] for i in range(31, 61))


def test_context_does_not_vouch_for_itself(spark):
    # Made-up numbers: under half of the strings after these words are phone numbers.
    texts = [f"the total is +49 30 12345{i:03d}" for i in range(5)] + [f"the total is {i}77" for i in range(1, 7)]
    rows = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), id="id").collect()
    assert {r.id for r in rows if r.spans} == set(range(5))


def test_other_contexts_vouch_for_a_string(spark):
    # Made-up numbers: "call me" is trusted by its seeds, "or fax" only with the strings that "call me" precedes too.
    local = ["030 1234567", "030 1234568"]
    texts = [f"call me +49 30 12345{i:03d}" for i in range(30)] + [f"call me {n}" for n in local]
    texts += [f"or fax +49 30 99345{i:03d}" for i in range(9)] + [f"or fax {n}" for n in [*local, "030 7654321"]]
    rows = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), id="id").collect()
    assert all(r.spans.startswith("phone:") for r in rows) and len(rows) == len(texts)


def test_contexts_in_contact_lists(spark):
    # Made-up numbers: most carry a country code, those of the last list do not.
    texts = [f"Phone: +49 30 12345{i:03d}\nFax:   +49 30 22345{i:03d}\n+49 30 32345{i:03d}" for i in range(30)]
    texts += ["Phone: 0171 234567\nFax: 0171 234568\n0171 234569"]
    rows = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), id="id").collect()
    assert {r.id: r.spans for r in rows}[30] == "phone:7:18,phone:24:35,phone:36:47"


def test_empty_table(spark):
    assert find_identifiers(spark.createDataFrame([], "doc_id long, text string, row int, email string")).count() == 0


def test_texts_with_very_many_labels_and_numbers(spark):
    # Made-up text: a domain of 100,000 labels, and 50,000 numbers in one text.
    domain = "a@b" + ".c" * 100_000
    numbers = " and ".join(f"id {n}" for n in range(50_000))
    rows = [(1, f"x {domain} y"), (2, f"{numbers} +49 30 1234567")]
    found = {r.id: r.spans for r in find_identifiers(spark.createDataFrame(rows, "id long, text string"), id="id").collect()}
    assert found == {1: f"email:2:{2 + len(domain)}", 2: f"phone:{len(numbers) + 1}:{len(numbers) + 15}"}


def test_likely_strings_are_runs_of_words_with_digits(spark):
    """Words end at any white space; only single blanks join them."""
    texts = [t or "" for t in TEXTS] + ["no such word here", "a1 b2  c3\td4 e f5@ g", " 1", "@", "x\u00a01 y\u20032", "é1 ü", "a" * 50000, "b " * 20000 + "7"]
    found = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", F.regexp_extract_all("text", F.lit(LIKELY), F.lit(0)).alias("found"))
    for row in found.collect():
        runs, last = [], None
        for word in re.finditer(r"\S+", texts[row.n], re.ASCII):
            if re.search("[0-9@]", word[0]):
                joined = last is not None and texts[row.n][last:word.start()] == " "
                runs = [*runs[:-1], f"{runs[-1]} {word[0]}"] if joined else [*runs, word[0]]
                last = word.end()
        assert row.found == runs


def test_texts_without_an_at_sign_are_not_searched_for_emails(spark):
    texts = spark.createDataFrame([("word",)], "text string")
    assert "Contains(text" in texts.select(strict_spans(F.col("text"))["email"])._jdf.queryExecution().optimizedPlan().toString()
