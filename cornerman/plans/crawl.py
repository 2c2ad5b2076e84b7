"""Jobs over landed pages: page audits, extraction views and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cornerman import schemas
from cornerman.operators import corrections, crawl as C, ingest as I, pages as P
from cornerman.operators.history import latest_card_events, latest_profiles
from cornerman.plans.common import table
from cornerman.sources import store
from cornerman.sources.tables import read_optional, read_table, stage_in

# What checking a fight page takes: upcoming listings and event pages tell which fights are still to come.
FIGHT_KINDS = ("upcoming_listing", "event", "fight")


def landed(spark: SparkSession, root: str) -> P.Landed:
    return P.Landed(read_table(spark, root, "landed_pages"))


def parsed(spark: SparkSession, root: str, kinds: tuple[str, ...] = (), stats: bool = False) -> P.Landed:
    """Landed pages (of some `kinds`) after one pass over their bodies.

    For jobs that compare several kinds of pages, or one kind with itself: they read
    the written, compact rows as often as they need.
    """
    pages = read_table(spark, root, "landed_pages")
    if kinds:
        pages = pages.filter(P.page_kind(F.col("url")).isin(*kinds))
    return P.Landed(pages).materialize(store.run_dir(spark, "parsed_pages"), stats)


def latest_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_page_fetches(read_table(spark, root, "landed_pages"))


def page_kinds(spark: SparkSession, root: str) -> DataFrame:
    return P.page_kinds(read_table(spark, root, "landed_pages"))


def event_links(spark: SparkSession, root: str) -> DataFrame:
    return C.event_links(landed(spark, root))


def fighter_links(spark: SparkSession, root: str) -> DataFrame:
    return C.fighter_links(landed(spark, root))


def event_headers(spark: SparkSession, root: str) -> DataFrame:
    return C.event_headers(landed(spark, root))


def event_results(spark: SparkSession, root: str) -> DataFrame:
    return C.event_results(landed(spark, root))


def card_links(spark: SparkSession, root: str) -> DataFrame:
    return C.card_links(landed(spark, root))


def fight_headers(spark: SparkSession, root: str) -> DataFrame:
    return C.fight_headers(parsed(spark, root, FIGHT_KINDS))


def fight_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return C.fight_outcomes(parsed(spark, root, FIGHT_KINDS))


def fight_corner_stats(spark: SparkSession, root: str) -> DataFrame:
    return C.fight_corner_stats(parsed(spark, root, FIGHT_KINDS, stats=True))


def fighter_profile_pages(spark: SparkSession, root: str) -> DataFrame:
    return C.fighter_profile_pages(landed(spark, root))


def reject_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    return C.reject_bad_pages(parsed(spark, root))


def events_after_latest(spark: SparkSession, root: str) -> DataFrame:
    return I.events_after_latest(landed(spark, root), table(spark, root, "bout_results"))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return I.late_events(landed(spark, root), table(spark, root, "bout_results"))


def unseen_landed_events(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "landed_pages")
    return I.unseen_landed_events(P.Landed(pages), P.latest_page_fetches(pages),
                                  table(spark, root, "bout_results"), table(spark, root, "bout_stats"))


def profiles_to_refresh(spark: SparkSession, root: str) -> DataFrame:
    return I.profiles_to_refresh(landed(spark, root), table(spark, root, "fighter_profiles"),
                                 table(spark, root, "bout_stats"))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored profiles refreshed from every landed profile page; writes the merged table."""
    out = out or store.run_dir(spark, "merge_profiles")
    merged = I.merge_profiles(landed(spark, root), table(spark, root, "fighter_profiles"))
    saved = _write(merged, f"{out}/fighter_profiles.parquet")
    return saved.select(*schemas.names(schemas.PROFILE_FIELDS))


def ingest_completed_tables(spark: SparkSession, pages: DataFrame, hist: dict[str, DataFrame], out: str) -> bool:
    """Run the completed-event ingest and write its tables under `out`.

    Returns False, writing nothing but the rejects, when no new result or statistic arrived.
    """
    parsed = P.Landed(pages).materialize(f"{out}/parsed")
    res = I.ingest_completed(parsed, hist["bout_results"], hist["bout_stats"], hist["fighter_profiles"],
                             stage=stage_in(f"{out}/added"))
    res.rejects.write.mode("overwrite").parquet(f"{out}/rejected_pages.parquet")
    if res.new_results.isEmpty() and res.new_stats.isEmpty():
        return False
    res.results.write.mode("overwrite").parquet(f"{out}/bout_results.parquet")
    res.stats.write.mode("overwrite").parquet(f"{out}/bout_stats.parquet")
    res.profiles.write.mode("overwrite").parquet(f"{out}/fighter_profiles.parquet")
    return True


def ingest_completed_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or store.run_dir(spark, "ingest_completed_events")
    hist = {n: read_optional(spark, root, n) for n in ("bout_results", "bout_stats", "fighter_profiles")}
    wrote = ingest_completed_tables(spark, read_table(spark, root, "landed_pages"), hist, out)
    results = spark.read.parquet(f"{out}/bout_results.parquet") if wrote else \
        I.latest_results(hist["bout_results"], keep_seq=True)
    return results.select(*schemas.names(schemas.RESULT_FIELDS))


def ingest_upcoming_tables(spark: SparkSession, pages: DataFrame, hist: dict[str, DataFrame], out: str) -> bool:
    parsed = P.Landed(pages).materialize(f"{out}/parsed")
    res = I.ingest_upcoming(parsed, hist["card_events"], hist["card_bouts"], stage=stage_in(f"{out}/added"))
    res.rejects.write.mode("overwrite").parquet(f"{out}/rejected_pages.parquet")
    if res.new_events.isEmpty() and res.new_bouts.isEmpty():
        return False
    res.card_events.write.mode("overwrite").parquet(f"{out}/card_events.parquet")
    res.card_bouts.write.mode("overwrite").parquet(f"{out}/card_bouts.parquet")
    return True


def ingest_upcoming_cards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or store.run_dir(spark, "ingest_upcoming_cards")
    hist = {n: read_optional(spark, root, n) for n in ("card_events", "card_bouts")}
    wrote = ingest_upcoming_tables(spark, read_table(spark, root, "landed_pages"), hist, out)
    bouts = spark.read.parquet(f"{out}/card_bouts.parquet") if wrote else \
        I.latest_card_bouts(hist["card_bouts"], keep_seq=True)
    return bouts.select(*schemas.names(schemas.CARD_BOUT_FIELDS))


def card_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or store.run_dir(spark, "card_refresh")
    refreshed = I.card_refresh(parsed(spark, root, FIGHT_KINDS), table(spark, root, "card_bouts"))
    saved = _write(refreshed, f"{out}/card_bouts.parquet")
    return saved.select(*schemas.names(schemas.CARD_BOUT_FIELDS))


def card_changes(spark: SparkSession, root: str) -> DataFrame:
    return I.card_changes(parsed(spark, root, FIGHT_KINDS), table(spark, root, "card_bouts"))


def result_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored results that the newest event pages contradict; writes the corrected result table."""
    out = out or store.run_dir(spark, "result_corrections")
    stored = table(spark, root, "bout_results")
    changes = _write(corrections.result_corrections(landed(spark, root), stored), f"{out}/changes.parquet")
    _write(corrections.corrected_results(stored, changes), f"{out}/bout_results.parquet")
    return changes.select("fight_id", "event_id", "change", "stored_winner_id", "landed_winner_id")
