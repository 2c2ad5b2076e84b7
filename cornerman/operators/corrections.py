"""Correcting stored results that a landed event page contradicts.

An ingest never revisits a stored event, so a result that was overturned later, or missed
at first, stays wrong until it is compared with the newest page of its event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cornerman import schemas
from cornerman.operators import crawl
from cornerman.operators.history import earliest_by_key, latest_results
from cornerman.operators.ingest import numbered_results, stored_event_ids
from cornerman.operators.pages import Landed


def result_corrections(landed: Landed, bout_results: DataFrame) -> DataFrame:
    """One row per fight of a stored event whose newest usable page differs from the stored result.

    `change` is `missing` for a win that is not stored, `annulled` for a stored result that is no
    win any more, and `winner` where the winners' ids differ. Names, dates and places are not compared.
    The landed row comes along, for `corrected_results`.
    """
    events = (landed.newest_good(landed.events_checked).join(landed.upcoming_event_ids, "event_id", "left_anti")
              .join(stored_event_ids(bout_results), "event_id", "left_semi"))
    rows = earliest_by_key(crawl.card_rows(events).where("fight_id is not null"), "fight_id", ["page_id", "pos"])
    stored = latest_results(bout_results).select("fight_id", F.col("winner_id").alias("stored_winner_id"), F.lit(True).alias("stored"))
    win = F.coalesce(F.col("flag") == "win", F.lit(False))
    found = rows.join(stored, "fight_id", "left").withColumn("landed_winner_id", F.when(win, F.col("first_id")))
    is_stored = F.col("stored").isNotNull()
    change = (F.when(win & ~is_stored, "missing").when(~win & is_stored, "annulled")
              .when(win & ~F.col("stored_winner_id").eqNullSafe(F.col("landed_winner_id")), "winner"))
    return found.withColumn("change", change).where("change is not null").select(
        "fight_id", "event_id", "change", "stored_winner_id", "landed_winner_id", F.when(win, F.col("first_name")).alias("landed_winner"),
        "date", "location", "page_id", "pos")


def corrected_results(bout_results: DataFrame, changes: DataFrame) -> DataFrame:
    """Current results with missing ones added, annulled ones removed and changed winners replaced."""
    columns = schemas.TABLES["bout_results"].fieldNames()
    of_stored = changes.where("change <> 'missing'").select("fight_id", "change", "landed_winner", "landed_winner_id")
    changed = F.coalesce(F.col("change") == "winner", F.lit(False))
    kept = (latest_results(bout_results, keep_seq=True).join(of_stored, "fight_id", "left").where("change is null or change = 'winner'")
            .withColumn("winner", F.when(changed, F.col("landed_winner")).otherwise(F.col("winner")))
            .withColumn("winner_id", F.when(changed, F.col("landed_winner_id")).otherwise(F.col("winner_id"))))
    missing = changes.where("change = 'missing'").withColumnsRenamed({"landed_winner": "first_name", "landed_winner_id": "first_id"})
    return kept.select(columns).unionByName(numbered_results(missing, bout_results).select(columns))
