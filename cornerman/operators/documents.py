"""Keyed documents: building, upgrading stored shapes, diffing and syncing.

Documents are JSON objects keyed by (collection, doc_id). Comparison is by
parsed value: one digest decides whether a stored document changed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from cornerman import schemas
from cornerman.operators.history import latest_bout_stats, latest_card_bouts, latest_results
from cornerman.sources.tables import spread

COLLECTIONS = ["fighters", "events", "fights", "upcoming_events", "upcoming_fights"]

# Fields that older event documents stored as a single string instead of a list.
EVENT_LIST_FIELDS = ["fight_id", "winner", "winner_id"]

def empty_list() -> Column:
    return F.array().cast("array<string>")


def split_badges(c: Column) -> Column:
    """Comma string to list, tokens untrimmed; null or '' gives []."""
    return F.when(c.isNull() | (c == ""), empty_list()).otherwise(F.split(c, ","))


def _nan_free(df: DataFrame) -> list[Column]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return cols


def fighter_documents(report: DataFrame) -> DataFrame:
    out = report.select(*_nan_free(report.drop("badges")), split_badges(F.col("badges")).alias("badges"))
    return out.select(F.col("id").alias("doc_id"), *out.columns)


def event_documents(bout_results: DataFrame) -> DataFrame:
    """One document per event: first non-null date and location, and aligned
    fight, winner and winner-id lists in seq order (null elements kept)."""
    rows = latest_results(bout_results, keep_seq=True).filter(F.col("event_id").isNotNull())

    def first_non_null(field: str) -> Column:
        order = F.when(F.col(field).isNotNull(), F.struct("seq", "fight_id"))
        return F.min_by(F.col(field), order).alias(field)

    # The lists are the document itself; each element carries only what they need.
    g = rows.groupBy("event_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "fight_id", "winner", "winner_id"))).alias("r"),
        first_non_null("date"), first_non_null("location"))

    return g.select(
        F.col("event_id").alias("doc_id"), "event_id", "date", "location",
        F.transform("r", lambda x: x["fight_id"]).alias("fight_id"),
        F.transform("r", lambda x: x["winner"]).alias("winner"),
        F.transform("r", lambda x: x["winner_id"]).alias("winner_id"),
        empty_list().alias("badges"))


def fight_documents(bout_stats: DataFrame) -> DataFrame:
    """One document per current fight with all recorded columns."""
    cols = schemas.names(schemas.BOUT_STAT_FIELDS)
    fights = latest_bout_stats(bout_stats).select(*cols)
    return fights.select(F.col("fight_id").alias("doc_id"), *_nan_free(fights), empty_list().alias("badges"))


def upcoming_event_documents(card_events: DataFrame) -> DataFrame:
    """One document per scheduled event with its newest known name, date and place.

    Each field is the value of the highest-seq version where it is not null: one
    aggregation, partially applied before the shuffle, so an event with many
    stored versions never gathers them in one place.
    """
    def newest(field: str) -> Column:
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("seq"))).alias(field)

    g = (card_events.filter(F.col("event_id").isNotNull()).groupBy("event_id")
         .agg(newest("event_name"), newest("date"), newest("location")))
    return g.select(F.col("event_id").alias("doc_id"), "event_id", "event_name", "date", "location",
                    empty_list().alias("badges"))


def upcoming_fight_documents(card_bouts: DataFrame) -> DataFrame:
    bouts = latest_card_bouts(card_bouts)
    return bouts.select(F.col("fight_id").alias("doc_id"), *bouts.columns, empty_list().alias("badges"))


def as_bodies(docs: DataFrame, collection: str) -> DataFrame:
    """(collection, doc_id, body) with every field written, nulls included."""
    fields = [c for c in docs.columns if c != "doc_id"]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return docs.select(F.lit(collection).alias("collection"), "doc_id", body.alias("body"))


def _list_variant(strings: Column) -> Column:
    return F.parse_json(F.to_json(strings))


def upgraded_body() -> Column:
    """The stored `body` in the current shape, with sorted keys."""
    fields = F.variant_get(F.parse_json(F.col("body")), "$", "map<string,variant>")

    def upgrade(k: Column, v: Column) -> Column:
        is_string = F.schema_of_variant(v) == "STRING"
        text = F.variant_get(v, "$", "string")
        as_badges = _list_variant(F.when(text == "", empty_list()).otherwise(F.split(text, ",")))
        as_single = _list_variant(F.when(text == "", empty_list()).otherwise(F.array(text)))
        event_field = (F.col("collection") == "events") & k.isin(*EVENT_LIST_FIELDS)
        return (F.when((k == "badges") & is_string, as_badges)
                .when(event_field & is_string, as_single)
                .otherwise(v))

    return F.to_json(F.transform_values(fields, upgrade))


def upgrade_stored_documents(doc_store: DataFrame) -> DataFrame:
    """Older shapes to the current one: a string badges becomes a list, and in
    events a string fight_id, winner or winner_id becomes a one-element list."""
    return spread(doc_store, "collection", "doc_id").select("collection", "doc_id", upgraded_body().alias("body"))


def may_be_older_shape() -> Column:
    """Whether the stored `body` can need an upgrade; never false for one that does.

    A field that should be a list starts as a string, or a letter of some name is written as an escape.
    """
    body = F.col("body")
    listed = "|".join(EVENT_LIST_FIELDS)
    return (body.rlike(r'"badges"\s*:\s*"') | body.rlike(r"\\u00[567]")
            | ((F.col("collection") == "events") & body.rlike(rf'"(?:{listed})"\s*:\s*"')))


def restored_results(doc_store: DataFrame) -> DataFrame:
    """Result rows read back from published event documents, one per listed fight.

    `pos` is the fight's place in its document. Winners come from the same place of their
    lists; a list that is null, missing or too short gives none.
    """
    fields = F.from_json("body", "fight_id array<string>, winner array<string>, winner_id array<string>, date string, location string")
    events = (upgrade_stored_documents(doc_store.filter(F.col("collection") == "events"))
              .select(F.col("doc_id").alias("event_id"), fields.alias("event")))
    return (events.select("event_id", "event", F.posexplode("event.fight_id").alias("pos", "fight_id"))
            .select("event_id", "pos", "fight_id", "event.date", "event.location", F.get("event.winner", F.col("pos")).alias("winner"),
                    F.get("event.winner_id", F.col("pos")).alias("winner_id")))


def _listed(field: str) -> str:
    """DuckDB: an event field as a list of strings; older documents hold a plain string."""
    path = f"json_extract(body, '$.{field}')"
    return (f"CASE json_type({path}) WHEN 'ARRAY' THEN CAST({path} AS VARCHAR[]) "
            f"WHEN 'VARCHAR' THEN CASE WHEN {path} ->> '$' = '' THEN [] ELSE [{path} ->> '$'] END END")


RESTORED_RESULTS_SQL = f"""
WITH events AS (SELECT doc_id, body ->> '$.date' AS date, body ->> '$.location' AS location, {_listed('fight_id')} AS fights,
                       {_listed('winner')} AS winners, {_listed('winner_id')} AS ids FROM doc_store WHERE collection = 'events')
SELECT doc_id AS event_id, (pos - 1)::INTEGER AS pos, fights[pos] AS fight_id, date, location, winners[pos] AS winner, ids[pos] AS winner_id
FROM (SELECT *, unnest(range(1, len(fights) + 1)) AS pos FROM events)
"""


def canonical(body: Column) -> Column:
    """Text that is equal for equal documents: key order and spacing do not count, and 300,
    300.0 and 3.0E2 are one number, however the writer spelled it.

    The function inside holds all it needs, so executors run it without this library installed.
    """
    def number(text: str) -> float | int:
        value = float(text)
        return int(value) if value.is_integer() else value

    def fields(pairs: list[tuple]) -> dict:
        found = dict(pairs)
        if len(found) < len(pairs):
            raise ValueError("a document names one field twice")
        return found

    def rewritten(bodies: pa.Array) -> pa.Array:
        parse = json.JSONDecoder(parse_float=number, object_pairs_hook=fields).decode
        write = json.JSONEncoder(sort_keys=True, separators=(",", ":"), check_circular=False).encode
        documents = (None if text is None else parse(text) for text in bodies.to_pylist())
        return pa.array([None if document is None else write(document) for document in documents], pa.string())

    return F.arrow_udf(rewritten, T.StringType())(body)


def document_diff(built: DataFrame, doc_store: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Label each built document new, updated or unchanged against the upgraded store.

    Built documents are compared only with stored ones of the same collection and
    doc_id; a built document appears in the output once. `stage` writes rows and reads
    them back: with it, built bodies are compared where they were built and not shuffled,
    and only new and updated documents are returned.
    """
    def digest(body: Column) -> Column:
        return F.unhex(F.sha2(canonical(body), 256))

    keys = ["collection", "doc_id"]
    current = F.when(may_be_older_shape(), upgraded_body()).otherwise(F.col("body"))
    stored = spread(doc_store, *keys).select(*keys, digest(current).alias("_stored"))
    if stage:
        return _changes(built, stage(stored), digest)
    # Digests decide, so only the built bodies are shuffled, and once.
    j = built.select(*keys, "body", digest(F.col("body")).alias("_built")).join(stored, keys, "left")
    status = (F.when(F.col("_stored").isNull(), "new")
              .when(F.col("_stored") == F.col("_built"), "unchanged").otherwise("updated"))
    return j.select("collection", "doc_id", "body", status.alias("status"))


def _changes(built: DataFrame, stored: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """New and updated documents, given the digests of the stored ones.

    The documents of one collection were grouped by their id, so only digests have to move.
    Python functions lose that grouping: built documents get their digest after the join, and
    only where there is one to compare it with.
    """
    def of(rows: DataFrame, collection: str) -> DataFrame:
        return rows.filter(F.col("collection") == collection)

    listed = [of(built, c).join(of(stored, c).drop("collection"), "doc_id", "left") for c in COLLECTIONS]
    others = (built.filter(~F.coalesce(F.col("collection").isin(COLLECTIONS), F.lit(False)))
              .join(stored, ["collection", "doc_id"], "left"))
    is_new = F.col("_stored").isNull()
    return (reduce(DataFrame.unionByName, [*listed, others])
            .filter(is_new | ~F.col("_stored").eqNullSafe(digest(F.when(~is_new, F.col("body")))))
            .select("collection", "doc_id", "body", F.when(is_new, "new").otherwise("updated").alias("status")))


def sync_documents(diff: DataFrame, doc_store: DataFrame) -> DataFrame:
    """The store after applying new and updated documents whole; nothing is deleted."""
    changes = diff.filter(F.col("status") != "unchanged").select("collection", "doc_id", "body")
    kept = doc_store.select("collection", "doc_id", "body").join(changes, ["collection", "doc_id"], "left_anti")
    return kept.unionByName(changes)


def orphan_documents(built: DataFrame, doc_store: DataFrame) -> DataFrame:
    return doc_store.select("collection", "doc_id").join(built.select("collection", "doc_id"),
                                                         ["collection", "doc_id"], "left_anti")


def sync_summary(diff: DataFrame, collections: list[str] = COLLECTIONS) -> DataFrame:
    """New and updated counts per collection, every collection present (zeros included).

    One aggregation counts all collections at once; its single row is unpivoted.
    """
    st, coll = F.col("status"), F.col("collection")
    aggs = []
    for i, c in enumerate(collections):
        aggs += [F.count_if((coll == c) & (st == "new")).alias(f"n{i}"),
                 F.count_if((coll == c) & (st == "updated")).alias(f"u{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("collection"), F.col(f"n{i}").cast("bigint").alias("new_docs"),
                              F.col(f"u{i}").cast("bigint").alias("updated_docs"))
                     for i, c in enumerate(collections)])
    return diff.agg(*aggs).select(F.inline(rows))


def stored_badge_tokens(doc_store: DataFrame) -> DataFrame:
    """(doc_id, badge) for every trimmed, non-empty badge token of stored fighter documents.

    The stored field is either a list or a comma string ('' or null is none).
    """
    from cornerman.functions.text import strip

    v = F.variant_get(F.parse_json(F.col("body")), "$.badges", "variant")
    kind = F.schema_of_variant(v)
    as_list = F.when(kind.startswith("ARRAY"), F.variant_get(v, "$", "array<string>"))
    as_text = F.when(kind == "STRING", F.split(F.variant_get(v, "$", "string"), ","))
    tokens = F.coalesce(as_list, as_text, empty_list())
    exploded = (spread(doc_store.filter(F.col("collection") == "fighters"), "doc_id")
                .select("doc_id", F.explode(tokens).alias("t"))
                .select("doc_id", strip(F.col("t")).alias("badge")))
    return exploded.filter(F.col("badge").isNotNull() & (F.col("badge") != ""))


def _unknown_badges_sql() -> str:
    from cornerman.operators.badges import LABELS

    catalogue = ", ".join("'" + label + "'" for label in LABELS)
    return f"""
WITH f AS (SELECT doc_id, json_extract(body, '$.badges') AS b FROM doc_store WHERE collection = 'fighters'),
t AS (SELECT doc_id, trim(unnest(CASE json_type(b) WHEN 'ARRAY' THEN CAST(b AS VARCHAR[])
                                         WHEN 'VARCHAR' THEN string_split(json_extract_string(b, '$'), ',')
                                         ELSE [] END)) AS badge FROM f)
SELECT DISTINCT doc_id, badge FROM t WHERE badge <> '' AND badge NOT IN ({catalogue})
"""


def unknown_badges(doc_store: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Badge tokens of stored fighter documents outside the catalogue (exact, case-sensitive)."""
    from cornerman.operators.badges import LABELS

    known = labels or LABELS
    return stored_badge_tokens(doc_store).filter(~F.col("badge").isin(*known)).distinct()


# Reference SQL (DuckDB) for the badge-token audit of stored fighter documents.
UNKNOWN_BADGES_SQL = _unknown_badges_sql()
