import random

from cornerman.llm.language_id import identify, page_parts

SYLLABLES = {"en": ["the", "ing", "and", "wh", "sh", "er"], "de": ["sch", "ung", "der", "ß", "ei", "pf"], "fr": ["eau", "que", "les", "è", "oi", "ment"]}


def prose(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def labelled(spark, rng):
    rows = [(i, prose(rng, l, 80), l, f"{l}.example") for i, l in enumerate(rng.choices(list(SYLLABLES), k=300))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_held_out_texts_and_texts_of_no_language(spark):
    rng = random.Random(1)
    held_out = [(i, prose(rng, l, 30), rng.choice(["en", l, None]), None, l) for i, l in enumerate(rng.choices(list(SYLLABLES), k=200))]
    # Deliberately unreadable texts.
    junk = [(1000, None), (1001, ""), (1002, "12 34 %%"), (1003, "zqxj vvkq xzzq jqxw kkzv qqjx")]
    rows = held_out + [(i, t, "en", "en.example", None) for i, t in junk]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, scores string")
    found = {r.doc_id: r for r in identify(docs, labelled(spark, rng)).collect()}
    assert len(found) == len(rows)
    assert sum(found[r[0]].language == r[4] for r in held_out) >= 195
    assert all(found[i].language is None and found[i].confidence == 0 for i, _ in junk)


def test_rare_language_of_a_large_table(spark):
    rng = random.Random(2)
    # Made-up words in another script: 3 of 9,003 texts.
    rare = [(i, " ".join("".join(rng.choices(["при", "ска", "ого", "ть", "ен"], k=2)) for _ in range(40)), "ru", "ru.example") for i in range(3)]
    common = [(100 + i, prose(rng, "en", 20), "en", "en.example") for i in range(9000)]
    train = spark.createDataFrame(rare + common, "doc_id long, text string, lang string, source string")
    found = identify(train.where("doc_id < 200"), train).collect()
    assert all(r.language == r.text_language == ("ru" if r.doc_id < 3 else "en") for r in found) and len(found) == 103


def test_host_decides_where_letters_do_not(spark):
    rng = random.Random(1)
    train = labelled(spark, rng)
    rows = [(i, prose(rng, "de", 40), None, "de.example") for i in range(60)] + [(i, prose(rng, "en", 40), None, "en.example") for i in range(60, 120)]
    rows += [(200, "er", None, "de.example"), (201, "er", None, "en.example")]
    found = {r.doc_id: r.language for r in identify(spark.createDataFrame(rows, train.schema), train).collect()}
    assert (found[200], found[201]) in {("de", "en"), (None, None)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert identify(none, none).count() == 0
    assert [r.language for r in identify(spark.createDataFrame([(1, "a b", None, None)], none.schema), none).collect()] == [None]


def test_page_parts(spark):
    html = "<!-- x --><HTML class=a lang='DE-at'><style>p{}</style><script>a<b</script><p>Guten <b>Tag</b>"
    rows = [(1, "https://u@www.Example.de:80/a?b", html), (2, None, None), (3, "no address", "plain")]
    found = {r.id: r for r in page_parts(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert found[1].text.split() == ["Guten", "Tag"]
    assert (found[1].host, found[1].suffix, found[1].declared) == ("www.example.de", "de", "DE")
    assert (found[2].text, found[2].host, found[3].host) == ("", "", "")
