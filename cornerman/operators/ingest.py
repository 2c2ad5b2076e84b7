"""Merging landed pages into stored history.

An ingest never revisits stored events: ids already in history are removed with
anti joins before anything is merged, so rerunning a batch adds nothing. New rows
carry the page_id of the page they came from as their `seq`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from cornerman import schemas
from cornerman.functions.dates import EPOCH_DEFAULT, parse_date, print_date
from cornerman.functions.text import last16
from cornerman.operators import crawl
from cornerman.operators.history import (
    earliest_by_key, latest_bout_stats, latest_by_key, latest_card_bouts, latest_card_events, latest_profiles,
    latest_result_date, latest_results, upsert_latest,
)
from cornerman.operators.pages import Landed

# Below this many stored profiles every listed fighter is refreshed.
PROFILE_FLOOR = 2000
PROFILE_URL = "http://example.com/fighter-details/"


def _cols(fields) -> list[str]:
    return schemas.names(fields)


def completed_events(landed: Landed) -> DataFrame:
    return landed.events.filter(~F.col("scheduled"))


def stored_event_ids(bout_results: DataFrame) -> DataFrame:
    """Distinct event ids of stored results.

    An event holds many result rows; reducing them to one per event (partially,
    before the shuffle the anti join needs anyway) keeps a large event from
    loading one join task with all its rows.
    """
    return bout_results.select("event_id").distinct()


def unseen_completed_events(landed: Landed, bout_results: DataFrame) -> DataFrame:
    return completed_events(landed).join(stored_event_ids(bout_results), "event_id", "left_anti")


def new_results(landed: Landed, bout_results: DataFrame) -> DataFrame:
    """Decided fights of completed events not yet stored; the first card row per fight wins."""
    events = unseen_completed_events(landed, bout_results)
    rows = (crawl.card_rows(events).filter((F.col("flag") == "win") & F.col("fight_id").isNotNull())
            .join(bout_results.select("fight_id"), "fight_id", "left_anti"))
    return numbered_results(earliest_by_key(rows, "fight_id", ["page_id", "pos"]), bout_results)


def numbered_results(first: DataFrame, bout_results: DataFrame) -> DataFrame:
    """Card rows as result rows, numbered upwards from the highest stored `seq`, in page and card order.

    Only one row per event page is numbered globally; the rest is counted within its page.
    """
    highest = F.coalesce(bout_results.select(F.max("seq")).scalar(), F.lit(0))
    before = Window.orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    pages = (first.groupBy("page_id").agg(F.count(F.lit(1)).alias("_rows"))
             .select("page_id", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    nth = F.row_number().over(Window.partitionBy("page_id").orderBy("pos", "fight_id"))
    return (first.withColumn("_nth", nth).join(pages, "page_id")
            .select("event_id", "fight_id", "date", "location", F.col("first_name").alias("winner"),
                    F.col("first_id").alias("winner_id"), (highest + F.col("_before") + F.col("_nth")).alias("seq")))


def empty_card_rejects(landed: Landed, bout_results: DataFrame) -> DataFrame:
    """New completed event pages with no card to read."""
    ev = unseen_completed_events(landed, bout_results)
    return ev.filter(F.size("card") == 0).select("page_id", "url", F.lit("missing_event_field").alias("reason"))


def new_bout_stats(landed: Landed, results: DataFrame, bout_stats: DataFrame) -> DataFrame:
    """Fight pages of decided fights whose statistics are not stored yet, dated by their event."""
    fights = landed.fights.join(bout_stats.select("fight_id"), "fight_id", "left_anti")
    dates = results.select("fight_id", F.col("date").alias("_event_date"))
    joined = fights.join(dates, "fight_id", "inner")
    return joined.select(*_cols(schemas.BOUT_STAT_FIELDS), F.col("_event_date").alias("date"),
                         F.col("page_id").alias("seq"))


def fighters_of_new_fights(landed: Landed, bout_stats: DataFrame) -> DataFrame:
    """Both fighters of every landed fight whose statistics are not stored."""
    new_fights = landed.fight_headers_chosen.join(bout_stats.select("fight_id"), "fight_id", "left_anti")
    return (new_fights.select(F.explode(F.array("r_id", "b_id")).alias("id"))
            .filter(F.col("id").isNotNull()).distinct())


def profiles_to_refresh(landed: Landed, profiles: DataFrame, bout_stats: DataFrame,
                        floor: int = PROFILE_FLOOR, url_prefix: str = PROFILE_URL) -> DataFrame:
    """All listed fighters while few profiles are stored; otherwise the fighters of new fights.

    The stored row count is a scalar subquery, so the choice stays inside one plan.
    """
    stored = profiles.select(F.count(F.lit(1))).scalar()
    listed = crawl.fighter_links(landed).select("id").filter(stored < F.lit(floor))
    in_new = fighters_of_new_fights(landed, bout_stats).filter(stored >= F.lit(floor))
    ids = listed.unionByName(in_new).distinct()
    return ids.select("id", F.concat(F.lit(url_prefix), F.col("id")).alias("url"))


def refreshed_profiles(landed: Landed, only: DataFrame | None = None) -> DataFrame:
    """The newest landed profile of each fighter (of `only`, when given), with its page_id as seq."""
    pages = crawl.fighter_profile_pages(landed, keep_page=True).withColumnRenamed("page_id", "seq")
    if only is not None:
        pages = pages.join(only.select("id"), "id", "left_semi")
    return latest_by_key(pages, "id", order="seq", keep_order=True)


def new_profiles(landed: Landed, profiles: DataFrame, known_stats: DataFrame) -> DataFrame:
    """Landed profiles of the fighters of new fights that are not stored yet.

    Rejected profile pages are skipped; among good fetches of a url the first counts.
    """
    good = landed.first_good(landed.profiles_checked)
    due = good.select(*_cols(schemas.PROFILE_FIELDS), F.col("page_id").alias("seq")).join(
        fighters_of_new_fights(landed, known_stats), "id", "left_semi")
    return latest_by_key(due, "id", order="seq", keep_order=True).join(profiles.select("id", "seq"), ["id", "seq"], "left_anti")


def merge_profiles(landed: Landed, profiles: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Stored profiles refreshed from landed profile pages; a landed profile replaces the stored one whole."""
    return upsert_latest(latest_profiles(profiles, keep_seq=True), refreshed_profiles(landed, only), "id")


@dataclass
class CompletedIngest:
    new_results: DataFrame
    results: DataFrame
    new_stats: DataFrame
    stats: DataFrame
    new_profiles: DataFrame
    profiles: DataFrame
    rejects: DataFrame


# Writes the rows an ingest adds to one history table and returns them read back
# (stage(rows, table_name) -> DataFrame), so that each set of added rows is
# computed once, whatever reads it afterwards.
Stage = Callable[[DataFrame, str], DataFrame]


def _staged(stage: Stage | None, df: DataFrame, table: str) -> DataFrame:
    return df if stage is None else stage(df, table)


def ingest_completed(landed: Landed, bout_results: DataFrame, bout_stats: DataFrame,
                     profiles: DataFrame, stage: Stage | None = None,
                     known_stats: DataFrame | None = None) -> CompletedIngest:
    """Add new decided fights, their statistics and refreshed profiles to history.

    Fights count as new for the profile refresh unless they are in `known_stats` (by
    default `bout_stats`). An ingest in batches passes the statistics stored before its
    first batch, so that a profile which lands after its fight is still taken.
    """
    new = _staged(stage, new_results(landed, bout_results), "bout_results")
    results = latest_results(bout_results, keep_seq=True).unionByName(new)
    new_stats = _staged(stage, new_bout_stats(landed, results, bout_stats), "bout_stats")
    stats = latest_bout_stats(bout_stats, keep_seq=True).unionByName(new_stats)
    known_stats = bout_stats if known_stats is None else known_stats
    refreshed = _staged(stage, new_profiles(landed, profiles, known_stats), "fighter_profiles")
    merged_profiles = upsert_latest(latest_profiles(profiles, keep_seq=True), refreshed, "id")
    rejects = landed.rejects.unionByName(empty_card_rejects(landed, bout_results)).dropDuplicates(["page_id"])
    return CompletedIngest(new, results, new_stats, stats, refreshed, merged_profiles, rejects)


# ---------------------------------------------------------------- scheduled cards

def scheduled_bouts(events: DataFrame, fights: DataFrame) -> DataFrame:
    """Bouts on the given scheduled event pages whose fight page landed, one per fight."""
    links = crawl.card_rows(events).select(F.col("page_id").alias("_event_page"), F.col("pos"),
                                           F.col("event_id").alias("_card_event"), "fight_id")
    heads = fights.select(*_cols(schemas.BOUT_HEAD_FIELDS), F.col("page_id").alias("seq"))
    return links.join(heads, "fight_id", "inner")


@dataclass
class UpcomingIngest:
    new_events: DataFrame
    card_events: DataFrame
    new_bouts: DataFrame
    card_bouts: DataFrame
    rejects: DataFrame


def ingest_upcoming(landed: Landed, card_events: DataFrame, card_bouts: DataFrame,
                    stage: Stage | None = None) -> UpcomingIngest:
    """Add newly announced events and their bouts; known events are not revisited."""
    events = landed.events.filter(F.col("scheduled")).join(card_events.select("event_id"), "event_id", "left_anti")
    new_events = _staged(stage, events.select(*_cols(schemas.CARD_EVENT_FIELDS), F.col("page_id").alias("seq")),
                         "card_events")
    bouts = (scheduled_bouts(events, landed.fight_headers_chosen)
             .join(card_bouts.select("fight_id"), "fight_id", "left_anti"))
    new_bouts = _staged(stage, earliest_by_key(bouts, "fight_id", ["_event_page", "pos"]).select(
        *_cols(schemas.CARD_BOUT_FIELDS), "seq"), "card_bouts")
    merged_events = latest_card_events(card_events, keep_seq=True).unionByName(new_events)
    merged_bouts = latest_card_bouts(card_bouts, keep_seq=True).unionByName(new_bouts)
    return UpcomingIngest(new_events, merged_events, new_bouts, merged_bouts, landed.rejects)


def newest_scheduled_bouts(landed: Landed) -> DataFrame:
    """Bouts of scheduled cards as the newest usable event and fight pages show them."""
    events = landed.newest_good(landed.events_checked).join(landed.upcoming_event_ids, "event_id", "left_semi")
    fights = landed.newest_good(landed.fight_heads_checked)
    return scheduled_bouts(events, fights)


def card_refresh(landed: Landed, card_bouts: DataFrame) -> DataFrame:
    """Every landed scheduled bout replaces its stored row; stored bouts not on a landed card stay."""
    landed_bouts = latest_by_key(newest_scheduled_bouts(landed), "fight_id", order="seq", keep_order=True)
    return upsert_latest(latest_card_bouts(card_bouts, keep_seq=True),
                         landed_bouts.select(*_cols(schemas.CARD_BOUT_FIELDS), "seq"), "fight_id")


def card_changes(landed: Landed, card_bouts: DataFrame) -> DataFrame:
    """Landed cards against stored bouts of the same events: added, dropped, changed or same."""
    cols = _cols(schemas.CARD_BOUT_FIELDS)
    lb = latest_by_key(newest_scheduled_bouts(landed), ["_card_event", "fight_id"], order="seq", keep_order=True)
    landed_side = lb.select(F.col("_card_event").alias("k_event"), F.col("fight_id").alias("k_fight"),
                            F.struct(*cols).alias("l"))
    # A card whose only page cannot be read says nothing about its bouts.
    events = landed.upcoming_event_ids.join(
        landed.events_checked.filter(F.col("reason").isNull()).select("event_id"), "event_id", "left_semi")
    stored = (latest_card_bouts(card_bouts).join(events, "event_id", "left_semi")
              .select(F.col("event_id").alias("k_event"), F.col("fight_id").alias("k_fight"),
                      F.struct(*cols).alias("s")))
    j = landed_side.join(stored, ["k_event", "k_fight"], "full_outer")
    change = (F.when(F.col("s").isNull(), "added").when(F.col("l").isNull(), "dropped")
              .when(F.col("l").eqNullSafe(F.col("s")), "same").otherwise("changed"))
    return j.select(F.col("k_event").alias("event_id"), F.col("k_fight").alias("fight_id"), change.alias("change"))


# ---------------------------------------------------------------- date gates

def dated_unseen_events(landed: Landed, bout_results: DataFrame) -> DataFrame:
    ev = unseen_completed_events(landed, bout_results).withColumn("_d", parse_date(F.col("date")))
    latest = latest_result_date(bout_results).scalar()
    return ev.filter(F.col("_d").isNotNull()).withColumn("latest_date", latest)


def events_after_latest(landed: Landed, bout_results: DataFrame) -> DataFrame:
    """New completed events dated after the latest stored result date (dates compared as dates)."""
    ev = dated_unseen_events(landed, bout_results)
    return ev.filter(F.col("_d") > F.col("latest_date")).select(
        "event_id", "event_name", print_date(F.col("_d")).alias("date"), "location")


def late_events(landed: Landed, bout_results: DataFrame) -> DataFrame:
    """New completed events a date filter would drop, with how many days they trail."""
    ev = dated_unseen_events(landed, bout_results)
    return ev.filter(F.col("_d") <= F.col("latest_date")).select(
        "event_id", print_date(F.col("_d")).alias("date"),
        F.datediff(F.col("latest_date"), F.col("_d")).cast("int").alias("days_late"))


def unseen_landed_events(landed: Landed, pages_latest: DataFrame, bout_results: DataFrame,
                         bout_stats: DataFrame) -> DataFrame:
    """Newest usable event and fight fetches whose id is not stored yet."""
    p = pages_latest.select("url", last16(F.col("url")).alias("id"))
    up = landed.upcoming_event_ids
    ev = (p.filter(F.col("url").contains("/event-details/"))
          .join(up.withColumnRenamed("event_id", "id"), "id", "left_anti")
          .join(stored_event_ids(bout_results).withColumnRenamed("event_id", "id"), "id", "left_anti")
          .select(F.lit("event").alias("kind"), "id", "url"))
    fi = (p.filter(F.col("url").contains("/fight-details/"))
          .join(bout_stats.select(F.col("fight_id").alias("id")), "id", "left_anti")
          .select(F.lit("fight").alias("kind"), "id", "url"))
    return ev.unionByName(fi)
