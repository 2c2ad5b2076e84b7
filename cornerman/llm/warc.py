"""Give not-modified captures the response they stand for.

A revisit record says that a page had not changed. It is resolved by an as-of join: the
latest earlier full response of the same canonical address. Its validators must agree,
and the headers that a not-modified answer may update replace the stored ones.

Records are joined by address and day. Each day first takes over the last response of
the days before, so the many captures of a busy address spread over its days. Only ids and
validators are sorted; headers follow by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cornerman.llm.stages import written

# Headers that describe the stored body or one connection: a not-modified answer leaves them alone.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")
# Query parameters that do not change the page.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid)"


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case without www and default port; no fragment or tracking parameters."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    # Neighbouring parameters are one match: each needs the separator before it.
    bare = F.regexp_replace(F.regexp_replace(bare, rf"(?i)([?&])(?:{TRACKING}=[^&]*(?:&|$))++", "$1"), r"[?&]+$", "")
    host = F.lower(F.regexp_extract(bare, r"^[A-Za-z]+://([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    rest = F.regexp_extract(bare, r"^[A-Za-z]+://[^/?]*(.*)$", 1)
    return F.when(host != "", F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))).otherwise(bare)


def _lowered(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the last one counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(pairs, F.create_map().cast("map<string,string>"), lambda done, e: F.map_concat(
        F.map_filter(done, lambda k, v: k != e["key"]), F.map_from_entries(F.array(e))))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Per revisit in `records` (record_id, kind, url, captured_at, headers): what it resolves to.

    `kind` is 'response' or 'revisit'; other kinds are ignored. Returns record_id,
    canonical `address`, `resolved_id`, `outcome` and merged `headers`. Outcomes: 'resolved'
    (a validator that both have agrees), 'unchecked' (they share no validator), 'changed'
    (validators differ, nothing merged), 'missing' (no earlier response). The entity tag
    decides before the modification date. Of responses at the same time the highest id counts. Revisits
    without address or time are missing. Repeated rows each get their result.
    """
    headers = _lowered(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    rows = written(records.where(F.col("kind").isin("response", "revisit"))
                   .select("record_id", "kind", canonical_url(F.col("url")).alias("address"), F.unix_micros("captured_at").alias("at"), headers.alias("headers"),
                           F.monotonically_increasing_id().alias("row"))
                   .withColumn("day", F.floor(F.col("at") / 86_400_000_000)), "warc-records")
    tag = F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    found = F.when(F.col("kind") == "response", F.struct("at", "record_id", "row", tag.alias("tag"), F.col("headers")["last-modified"].alias("modified")))
    narrow = rows.where("address is not null and at is not null").select(
        "row", "kind", "address", "at", "day", tag.alias("tag"), F.col("headers")["last-modified"].alias("modified"), found.alias("response"))
    days = narrow.groupBy("address", "day").agg(F.max("response").alias("latest"))
    earlier_days = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("address", "day", F.max("latest").over(earlier_days).alias("carried"))
    before = Window.partitionBy("address", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    matched = (narrow.withColumn("today", F.max("response").over(before)).where("kind = 'revisit'")
               .join(carried, ["address", "day"]).withColumn("match", F.coalesce("today", "carried")))
    same = F.coalesce(F.col("tag") == F.col("match.tag"), F.col("modified") == F.col("match.modified"))
    judged = matched.select("row", F.col("match.record_id").alias("resolved_id"), F.col("match.row").alias("resolved_row"),
                            F.when(F.col("match").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked").alias("outcome"))
    stored = rows.where("kind = 'response'").select(F.col("row").alias("resolved_row"), F.col("headers").alias("stored"))
    update = F.map_filter("headers", lambda k, v: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(update), k)), update)
    return (rows.where("kind = 'revisit'").select("row", "record_id", "address", "headers").join(judged, "row", "left")
            .join(stored, "resolved_row", "left")
            .select("record_id", "address", "resolved_id", F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                    F.when(F.col("outcome").isin("resolved", "unchecked"), merged).alias("headers")))
