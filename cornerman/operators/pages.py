"""Landed pages: kinds, fetch outcomes, rejects and the choice of one page per url.

HTML is parsed once per page kind in a narrow projection; everything after that
(selection, rejects, joins) works on the compact parsed rows, so page bodies
never cross a shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, functions as F

from cornerman import schemas
from cornerman.functions.text import last16
from cornerman.operators import extract as X
from cornerman.operators.history import earliest_by_key, latest_by_key
from cornerman.sources.tables import spread

# Page kind by url path, tested in this order.
KINDS = [
    ("completed_listing", "/statistics/events/completed"),
    ("upcoming_listing", "/statistics/events/upcoming"),
    ("fighter_listing", "/statistics/fighters"),
    ("event", "/event-details/"),
    ("fight", "/fight-details/"),
    ("profile", "/fighter-details/"),
]
LISTINGS = {"completed_listing": "completed", "upcoming_listing": "upcoming", "fighter_listing": "fighters"}


def page_kind(url: Column) -> Column:
    out = None
    for kind, path in KINDS:
        out = F.when(url.contains(path), kind) if out is None else out.when(url.contains(path), kind)
    return out.otherwise("other")


def fetch_ok(df: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def is_truncated(html: Column) -> Column:
    """A body that, trailing white space ignored, does not end with </html>."""
    return ~html.rlike(r"</html>\s*$")


def page_kinds(pages: DataFrame) -> DataFrame:
    """Fetch counts by kind and outcome, and the distinct urls behind them."""
    return (pages.select(page_kind(F.col("url")).alias("kind"), fetch_ok(pages).alias("ok"), "url")
            .groupBy("kind", "ok")
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("url").alias("urls")))


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """The newest usable fetch per url (status 200 with a body)."""
    return latest_by_key(pages.filter(fetch_ok(pages)), "url", order="page_id", keep_order=True).select(
        *[f.name for f in schemas.LANDED_PAGES.fields])


class Landed:
    """Parsed views over a table of landed pages.

    Every view is lazy; a job builds only what it reads. The default choice among
    repeated fetches of one url is the lowest page_id that passes the reject checks.
    """

    def __init__(self, pages: DataFrame):
        self.pages = spread(pages, "url")

    # ------------------------------------------------------------ parsing
    def _kind(self, kind: str) -> DataFrame:
        p = self.pages
        return (p.filter(F.col("url").contains(dict(KINDS)[kind]) & fetch_ok(p))
                .filter(page_kind(F.col("url")) == kind)
                .withColumn("truncated", is_truncated(F.col("html"))))

    @cached_property
    def fetches(self) -> DataFrame:
        p = self.pages
        return p.select("page_id", "url", page_kind(F.col("url")).alias("kind"), fetch_ok(p).alias("ok"),
                        F.when(fetch_ok(p), is_truncated(F.col("html"))).otherwise(F.lit(False)).alias("truncated"))

    @cached_property
    def listing_pages(self) -> DataFrame:
        """One row per usable listing fetch with its links in document order."""
        p = self.pages
        staged = (p.filter(F.col("url").contains("/statistics/") & fetch_ok(p))
                  .select("page_id", "url", page_kind(F.col("url")).alias("kind"),
                          is_truncated(F.col("html")).alias("truncated"), "html")
                  .filter(F.col("kind").isin(*LISTINGS)))
        return X.parse_listings(staged, ["page_id", "url", "kind", "truncated"])

    @cached_property
    def listing_links(self) -> DataFrame:
        """Every listing-class link of every usable listing fetch."""
        return self.listing_pages.select("page_id", "url", "kind", "truncated",
                                         F.posexplode_outer("links").alias("pos", "link"))

    @cached_property
    def event_pages(self) -> DataFrame:
        base = self._kind("event").withColumn("event_id", last16(F.col("url")))
        return X.parse_events(base, ["page_id", "url", "truncated", "event_id"])

    @cached_property
    def fight_pages(self) -> DataFrame:
        base = self._kind("fight").withColumn("fight_id", last16(F.col("url")))
        return X.parse_fights(base, ["page_id", "url", "truncated", "fight_id"])

    @cached_property
    def fight_heads(self) -> DataFrame:
        """Fight pages with header and outcome fields only (no statistic cells)."""
        base = self._kind("fight").withColumn("fight_id", last16(F.col("url")))
        return X.parse_fights(base, ["page_id", "url", "truncated", "fight_id"], stats=False)

    @cached_property
    def profile_pages(self) -> DataFrame:
        base = self._kind("profile").withColumn("id", last16(F.col("url")))
        return X.parse_profiles(base, ["page_id", "url", "truncated", "id"])

    def materialize(self, path: str, stats: bool = True) -> "Landed":
        """Parse every page once, write the compact parsed table under `path`
        (cutting lineage back to the page bodies) and return views over it.
        Without `stats`, fights have their header and outcome only."""
        parsed = parse_all(self.pages, stats)
        parsed.write.mode("overwrite").partitionBy("kind").parquet(path)
        spark = self.pages.sparkSession
        return ParsedLanded(spark, path, spark.read.schema(parsed.schema).parquet(path))

    # ------------------------------------------------------------ checks
    @cached_property
    def good_listings(self) -> DataFrame:
        """Links of the chosen fetch of each listing url."""
        chosen = earliest_by_key(self.listing_pages.filter(~F.col("truncated")), "url", ["page_id"])
        return chosen.select("page_id", "url", "kind", "truncated", F.posexplode_outer("links").alias("pos", "link"))

    @cached_property
    def upcoming_event_ids(self) -> DataFrame:
        """Events linked from an upcoming listing."""
        return (self.good_listings.filter((F.col("kind") == "upcoming_listing") & F.col("link").contains("/event-details/"))
                .select(last16(F.col("link")).alias("event_id")).distinct())

    def _event_reason(self) -> Column:
        return F.when(F.col("event_name").isNull() | F.col("date").isNull() | (F.col("date") == ""),
                      F.lit("missing_event_field"))

    @cached_property
    def scheduled_fight_ids(self) -> DataFrame:
        """Fights linked from a usable page of a scheduled event."""
        ev = (self.event_pages.filter(~F.col("truncated") & self._event_reason().isNull())
              .join(self.upcoming_event_ids, "event_id", "left_semi"))
        return (ev.select(F.explode("card").alias("row"))
                .select(last16(F.col("row.fight_url")).alias("fight_id"))
                .filter(F.col("fight_id").isNotNull()).distinct())

    def _fight_checked(self, fights: DataFrame) -> DataFrame:
        sched = self.scheduled_fight_ids.withColumn("scheduled", F.lit(True))
        f = fights.join(sched, "fight_id", "left").withColumn("scheduled", F.coalesce("scheduled", F.lit(False)))
        missing_ids = F.col("r_id").isNull() | F.col("b_id").isNull()
        missing_outcome = ~F.col("scheduled") & (F.col("method").isNull() | F.col("match_time_sec").isNull())
        reason = (F.when(F.col("truncated"), "truncated")
                  .when(missing_ids | missing_outcome, "missing_fight_field"))
        return f.withColumn("reason", reason)

    @cached_property
    def events_checked(self) -> DataFrame:
        return self.event_pages.withColumn(
            "reason", F.when(F.col("truncated"), "truncated").otherwise(self._event_reason()))

    @cached_property
    def fights_checked(self) -> DataFrame:
        return self._fight_checked(self.fight_pages)

    @cached_property
    def fight_heads_checked(self) -> DataFrame:
        return self._fight_checked(self.fight_heads)

    @cached_property
    def profiles_checked(self) -> DataFrame:
        return self.profile_pages.withColumn(
            "reason", F.when(F.col("truncated"), "truncated").when(F.col("name").isNull(), "missing_profile_field"))

    @cached_property
    def rejects(self) -> DataFrame:
        """Every landed row that cannot yield its required fields, with the first failing check."""
        f = self.fetches
        base = f.filter(~F.col("ok") | F.col("truncated")).select(
            "page_id", "url", F.when(~F.col("ok"), "fetch_failed").otherwise("truncated").alias("reason"))
        parts = [base]
        for t in (self.events_checked, self.fight_heads_checked, self.profiles_checked):
            parts.append(t.filter(F.col("reason").isNotNull() & ~F.col("truncated")).select("page_id", "url", "reason"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------ choices
    @staticmethod
    def first_good(checked: DataFrame) -> DataFrame:
        """The lowest-page_id fetch per url that passed the checks."""
        return earliest_by_key(checked.filter(F.col("reason").isNull()), "url", ["page_id"])

    @staticmethod
    def newest_good(checked: DataFrame) -> DataFrame:
        return latest_by_key(checked.filter(F.col("reason").isNull()), "url", order="page_id", keep_order=True)

    @cached_property
    def events(self) -> DataFrame:
        """Chosen event pages, flagged as scheduled when an upcoming listing links them."""
        up = self.upcoming_event_ids.withColumn("scheduled", F.lit(True))
        return (self.first_good(self.events_checked).join(up, "event_id", "left")
                .withColumn("scheduled", F.coalesce("scheduled", F.lit(False))))

    @cached_property
    def fights(self) -> DataFrame:
        return self.first_good(self.fights_checked)

    @cached_property
    def fight_headers_chosen(self) -> DataFrame:
        return self.first_good(self.fight_heads_checked)


def parse_all(pages: DataFrame, stats: bool = True) -> DataFrame:
    """Every landed row parsed in one pass over the page bodies.

    One row per fetch: kind, outcome and, for usable pages, the fields of its kind
    in a struct (`links`, `event`, `fight` or `profile`). Each page is read once,
    whatever mix of kinds a job needs afterwards.
    """
    kind, ok, html = F.col("kind"), F.col("ok"), F.col("html")
    base = pages.select("page_id", "url", page_kind(F.col("url")).alias("kind"), fetch_ok(pages).alias("ok"),
                        F.when(fetch_ok(pages), is_truncated(F.col("html"))).otherwise(F.lit(False)).alias("truncated"),
                        F.when(fetch_ok(pages), F.col("html")).alias("html"))
    keep = ["page_id", "url", "kind", "ok", "truncated"]

    def only(k, e):
        return F.when(kind == k, e)

    parts = {"links": F.when(kind.isin(*LISTINGS), X.listing_links(html))}
    parts.update({n: only("event", e) for n, e in X.event_parts(html, "ev").items()})
    parts.update({n: only("fight", e) for n, e in X.fight_parts(html, "fi", stats).items()})
    parts.update({n: only("profile", e) for n, e in X.profile_parts(html, "pr").items()})
    staged = base.select(*keep, *[e.alias(n) for n, e in parts.items()])

    def packed(k, fields):
        return only(k, F.struct(*[e.alias(n) for n, e in fields.items()])).alias(k)

    return staged.select(*keep, "links", packed("event", X.event_fields("ev")), packed("fight", X.fight_fields("fi", stats)),
                         packed("profile", X.profile_fields("pr")))


class ParsedLanded(Landed):
    """Landed views over a parsed table written by `Landed.materialize`, or over
    the parsed batches the page stream appends."""

    def __init__(self, spark, path: str, parsed: DataFrame | None = None):
        self.path = path
        self.spark = spark
        self.pages = None
        self.parsed = parsed if parsed is not None else spark.read.parquet(path)

    def _rows(self, kind: str) -> DataFrame:
        return self.parsed.filter((F.col("kind") == kind) & F.col("ok"))

    @cached_property
    def fetches(self) -> DataFrame:
        return self.parsed.select("page_id", "url", "kind", "ok", "truncated")

    @cached_property
    def listing_pages(self) -> DataFrame:
        return (self.parsed.filter(F.col("kind").isin(*LISTINGS) & F.col("ok"))
                .select("page_id", "url", "kind", "truncated", "links"))

    @cached_property
    def event_pages(self) -> DataFrame:
        return self._rows("event").select("page_id", "url", "truncated", last16(F.col("url")).alias("event_id"),
                                          "event.*")

    @cached_property
    def fight_pages(self) -> DataFrame:
        return self._rows("fight").select("page_id", "url", "truncated", last16(F.col("url")).alias("fight_id"),
                                          "fight.*")

    @cached_property
    def fight_heads(self) -> DataFrame:
        cols = [c for c in schemas.names(schemas.BOUT_HEAD_FIELDS) + schemas.names(schemas.BOUT_OUTCOME_FIELDS)
                if c != "fight_id"]
        return self._rows("fight").select("page_id", "url", "truncated", last16(F.col("url")).alias("fight_id"),
                                          *[F.col(f"fight.{c}").alias(c) for c in cols])

    @cached_property
    def profile_pages(self) -> DataFrame:
        return self._rows("profile").select("page_id", "url", "truncated", last16(F.col("url")).alias("id"),
                                            "profile.*")


# Reference SQL (DuckDB) for the page audits.
PAGE_KINDS_SQL = """
SELECT CASE WHEN contains(url, '/statistics/events/completed') THEN 'completed_listing'
            WHEN contains(url, '/statistics/events/upcoming') THEN 'upcoming_listing'
            WHEN contains(url, '/statistics/fighters') THEN 'fighter_listing'
            WHEN contains(url, '/event-details/') THEN 'event'
            WHEN contains(url, '/fight-details/') THEN 'fight'
            WHEN contains(url, '/fighter-details/') THEN 'profile' ELSE 'other' END AS kind,
       (http_status = 200 AND html IS NOT NULL) AS ok,
       count(*)::BIGINT AS fetches, count(DISTINCT url)::BIGINT AS urls
FROM landed_pages GROUP BY ALL
"""

LATEST_PAGE_FETCHES_SQL = """
SELECT page_id, url, timezone('UTC', fetched_at) AS fetched_at, http_status, html FROM landed_pages
WHERE http_status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY page_id DESC) = 1
"""
