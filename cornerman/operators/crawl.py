"""Typed tables read off landed pages: links, event headers and results, card
links, fight headers and outcomes, fighter profiles, and the rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cornerman import schemas
from cornerman.functions.text import last16
from cornerman.operators.history import earliest_by_key, latest_by_key
from cornerman.operators.pages import Landed


def event_links(landed: Landed) -> DataFrame:
    """Every listing-class link on completed and upcoming listings, in page order."""
    ll = landed.good_listings.filter(F.col("kind").isin("completed_listing", "upcoming_listing")
                                     & F.col("link").isNotNull())
    return ll.select("page_id", F.col("pos").cast("int"),
                     F.when(F.col("kind") == "completed_listing", "completed").otherwise("upcoming").alias("listing"),
                     F.col("link").alias("url"), last16(F.col("link")).alias("event_id"))


def fighter_links(landed: Landed) -> DataFrame:
    ll = landed.good_listings.filter((F.col("kind") == "fighter_listing") & F.col("link").contains("/fighter-details/"))
    return ll.select(F.col("link").alias("url")).distinct().select("url", last16(F.col("url")).alias("id"))


def event_headers(landed: Landed) -> DataFrame:
    return landed.events.select("event_id", "event_name", "date", "location")


def card_rows(events: DataFrame) -> DataFrame:
    """One row per card row of the given event pages, with its position."""
    sched = F.col("scheduled") if "scheduled" in events.columns else F.lit(None).cast("boolean")
    return (events.select("page_id", "event_id", "date", "location", sched.alias("scheduled"),
                          F.posexplode("card").alias("pos", "row"))
            .select("page_id", "event_id", "date", "location", "scheduled", F.col("pos").cast("int"),
                    F.col("row.fight_url").alias("fight_url"), last16(F.col("row.fight_url")).alias("fight_id"),
                    F.col("row.flag").alias("flag"), F.col("row.first_name").alias("first_name"),
                    F.col("row.first_id").alias("first_id")))


def event_results(landed: Landed) -> DataFrame:
    """Card rows of completed event pages; the listed winner only on a 'win' flag."""
    rows = card_rows(landed.events.filter(~F.col("scheduled"))).filter(F.col("fight_id").isNotNull())
    first = earliest_by_key(rows, "fight_id", ["page_id", "pos"])
    win = F.col("flag") == "win"
    return first.select("event_id", "fight_id", "flag", "date", "location",
                        F.when(win, F.col("first_name")).alias("winner"),
                        F.when(win, F.col("first_id")).alias("winner_id"))


def card_links(landed: Landed) -> DataFrame:
    rows = card_rows(landed.events.filter(F.col("scheduled")))
    return rows.select("event_id", "pos", "fight_id", F.col("fight_url").alias("url"))


def fight_headers(landed: Landed) -> DataFrame:
    return landed.fight_headers_chosen.select(*schemas.names(schemas.BOUT_HEAD_FIELDS))


def fight_corner_stats(landed: Landed) -> DataFrame:
    """The statistics of both corners, 72 columns, of every landed fight page that has them."""
    return landed.fights.select("fight_id", *[f"{side}_{name}" for side in ("r", "b") for name in schemas.CORNER_NAMES])


def fight_outcomes(landed: Landed) -> DataFrame:
    return (landed.fight_headers_chosen.filter(F.col("method").isNotNull())
            .select("fight_id", *schemas.names(schemas.BOUT_OUTCOME_FIELDS)))


def fighter_profile_pages(landed: Landed, keep_page: bool = False) -> DataFrame:
    """Typed profiles from the newest usable fetch of each profile url."""
    newest = latest_by_key(landed.profile_pages, "url", order="page_id", keep_order=True)
    cols = schemas.names(schemas.PROFILE_FIELDS) + (["page_id"] if keep_page else [])
    return newest.select(*cols)


def reject_bad_pages(landed: Landed) -> DataFrame:
    return landed.rejects
