"""Personal identifiers in whole texts: fixed formats first, then contexts learned from them.

Emails, addresses of machines, card and phone numbers that match a strict format are
seeds. The two words before a seed are a lexical pattern, in which any other string with
digits is the word 0; at the start of a text, one word is enough. Patterns and the
identifier-like strings they precede form a graph: a pattern is worth the share of its
strings that are seeds or that patterns trusted earlier precede too. A pattern so never
gains from what it says itself. Patterns that many different seeds support and that are
nearly always right are trusted and add strings which the strict formats miss, such as a
phone number without its country code.

Texts are read once; what follows works on the few identifier-like strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cornerman.llm.stages import written

KINDS = ("email", "ip", "card", "phone")

# Strict formats. Look-behinds and possessive repeats make each text position a start at most once.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # A run of digits with single blanks or hyphens between, taken whole.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every match of a format holds, where a search takes long to find that there is none.
NEEDED = {"email": "@"}
# Neighbouring words that hold a digit or an @, as one string. Looking ahead passes other words several times as fast.
LIKELY = r"(?<!\S)(?=\S*[0-9@])[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"

# Different seeds that a pattern needs, the worth from which it is trusted, and scoring rounds.
MIN_SEEDS = 5
TRUSTED = 0.9
ROUNDS = 3

# Running sums are formed in pieces of so many matches, so that time grows in proportion to their number.
PIECE = 256
# Characters before a string that usually hold the two words of its context.
NEAR = 80


def _sums_before(sizes: Column) -> Column:
    """For each number of an array, the sum of all before it."""
    def running(numbers: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(numbers, first, lambda done, n: F.struct(
            (done["sum"] + n).alias("sum"), F.array_append(done["sums"], done["sum"]).alias("sums")), lambda done: done["sums"])

    def joined(pieces: Column) -> Column:
        starts = running(F.transform(pieces, lambda p: F.aggregate(p, F.lit(0), lambda s, n: s + n)), F.lit(0))
        return F.flatten(F.zip_with(pieces, starts, running))

    def cut(numbers: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(PIECE)), lambda at: F.slice(numbers, at, F.lit(PIECE)))

    return F.get(F.transform(F.transform(F.array(sizes), cut), joined), F.lit(0))


def _last_words(text: Column) -> Column:
    """The last two words, in lower case with one blank between."""
    return F.lower(F.substring_index(F.trim(F.regexp_replace(text, r"\s++", " ")), " ", -2))


def _context(between: Column, nth: Column) -> Column:
    """The two words before a match, given the texts between matches; each earlier match is the word 0."""
    # Two matches back, at most, lie within two words.
    earlier = F.when(nth > 0, F.concat(F.when(nth > 1, "0 ").otherwise(""), F.get(between, nth - 1), F.lit(" 0 "))).otherwise("")
    whole = F.concat(earlier, F.get(between, nth))
    near = F.right(whole, F.lit(NEAR))
    # A third word shows that the last two are whole.
    return F.when(near.rlike(r"\S\s+\S+\s+\S+\s*$"), _last_words(near)).otherwise(_last_words(whole))


def _places(text: Column, pattern: str, contexts: bool = False, needs: str = "") -> Column:
    """All matches with start and end in characters; with `contexts`, also the two words before each.

    Every match holds `needs`, so texts without it are not searched.
    """
    def places(m: Column) -> Column:
        passed = F.zip_with(m["values"], m["between"], lambda value, before: F.char_length(value) + F.char_length(before))
        starts = F.zip_with(_sums_before(F.slice(passed, F.lit(1), F.size(m["values"]))), m["values"], lambda at, value: F.struct(
            at.alias("at"), value.alias("value")))
        return F.transform(starts, lambda s, nth: F.struct(
            (s["at"] + F.char_length(F.get(m["between"], nth))).alias("start"),
            (s["at"] + F.char_length(F.get(m["between"], nth)) + F.char_length(s["value"])).alias("end"), s["value"].alias("value"),
            *([_context(m["between"], nth).alias("pattern")] if contexts else [])))

    # As an array's only element, what the expressions find is computed once and then only referred to.
    matches = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("between")))
    kind = f"array<struct<start:int,end:int,value:string{',pattern:string' if contexts else ''}>>"
    found = text.contains(needs) & text.rlike(pattern)
    return F.when(found, F.get(F.transform(matches, places), F.lit(0))).otherwise(F.array().cast(kind))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Every second digit from the right counts twice, as the sum of its digits; the total ends in 0."""
    digits = F.reverse(_digits(value))
    doubled = F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(
        i % 2 == 0, F.get(doubled, F.substring(digits, i, F.lit(1)).cast("int"))).otherwise(F.substring(digits, i, F.lit(1)).cast("int")))
    return total % 10 == 0


def _is_valid(kind: str):
    return lambda match: _valid(kind, match["value"])


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Leading zeros do not make a part larger.
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                        & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column) -> dict[str, Column]:
    """Per kind, the leftmost matches of its format that are valid; others are dropped."""
    return {kind: F.transform(F.filter(_places(text, FORMATS[kind], needs=NEEDED.get(kind, "")), _is_valid(kind)),
                              lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
            for kind in KINDS}


def _with_kind(nth: int, kind: str):
    return lambda span: F.struct(F.lit(nth).alias("nth"), F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _learned(strings: DataFrame) -> DataFrame:
    """Strings (row, start, end, value, pattern, kind) that trusted patterns add; `kind` is null unless a seed."""
    # Patterns need enough different seeds of a kind; the others leave the graph before any round.
    supported = (strings.where("kind is not null").groupBy("pattern", "kind")
                 .agg(F.count_distinct("value").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS).select("pattern", F.col("kind").alias("as")))
    graph = written(strings.join(supported, "pattern").groupBy("pattern", "as", "value")
                    .agg(F.max(F.coalesce(F.col("kind") == F.col("as"), F.lit(False))).alias("seed"),
                         F.max(F.col("kind").isNotNull()).alias("known")), "pii-graph")
    trusted, rest = None, graph.withColumn("belief", F.col("seed"))
    for _ in range(ROUNDS):
        new = written(rest.groupBy("pattern", "as").agg(F.avg(F.col("belief").cast("double")).alias("worth"))
                      .where(F.col("worth") >= TRUSTED), "pii-trusted")
        trusted = trusted.unionByName(new) if trusted else new
        if new.isEmpty():
            break
        # Only patterns that are not trusted yet, and so have said nothing, are judged again.
        said = graph.join(new, ["pattern", "as"]).where("not known").select("value", "as", F.lit(True).alias("said")).distinct()
        rest = written(rest.join(new, ["pattern", "as"], "left_anti").join(said, ["value", "as"], "left")
                       .withColumn("belief", F.col("belief") | (~F.col("known") & F.coalesce("said", F.lit(False)))).drop("said"), "pii-beliefs")
    return (strings.where("kind is null").join(trusted, "pattern").groupBy("row", "start", "end")
            .agg(F.max_by("as", F.struct("worth", "as")).alias("kind")))


def find_identifiers(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, counts per kind and `base_sha256` of the strict spans, and all `spans`.

    Spans read kind:start:end in characters, end exclusive, ordered by kind and start and
    joined by commas. A null text is empty. Learned spans never overlap strict ones.
    Repeated rows each get their result.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.col(id).alias("id"), body.alias("text"))
    strict = strict_spans(F.col("text"))
    tagged = F.concat(*[F.transform(F.col(kind), _with_kind(nth, kind)) for nth, kind in enumerate(KINDS)])
    likely = F.transform(_places(F.col("text"), LIKELY, contexts=True), lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.char_length(F.rtrim(m["value"], F.lit(".,;:!?")))).alias("end"),
        F.rtrim(m["value"], F.lit(".,;:!?")).alias("value"),
        m["pattern"].alias("pattern")))
    found = written(texts.select("id", *[strict[k].alias(k) for k in KINDS], likely.alias("likely"))
                    .select("id", tagged.alias("base"), "likely", F.monotonically_increasing_id().alias("row")), "pii-strict")
    strings = (found.where(F.size("likely") > 0).select("row", "base", F.explode("likely").alias("s"))
               .select("row", "s.*", F.filter("base", lambda b: (b["start"] < F.col("s.end")) & (F.col("s.start") < b["end"]))[
                   "kind"].alias("kinds"))
               .where("pattern <> ''").select("row", "start", "end", "value", "pattern", F.get("kinds", F.lit(0)).alias("kind")))
    order = F.array(*[F.lit(k) for k in KINDS])
    added = (_learned(strings).groupBy("row").agg(F.collect_list(F.struct(
        (F.array_position(order, F.col("kind")) - 1).cast("int").alias("nth"), "kind", "start", "end")).alias("added")))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return (found.drop("likely").join(added, "row", "left")
            .select(F.col("id").alias(id), *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                    _joined(F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(
                        "array<struct<nth:int,kind:string,start:int,end:int>>"))))).alias("spans")))
