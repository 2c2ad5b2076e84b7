"""Scheduled bouts with both fighters side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cornerman.functions.dates import parse_date, print_date
from cornerman.operators.careers import opponent_records
from cornerman.operators.history import latest_card_bouts, latest_card_events, latest_profiles
from cornerman.operators.ratings import fighter_ratings
from cornerman.operators.report import fighter_badges


def card_previews(card_bouts: DataFrame, card_events: DataFrame, profiles: DataFrame, bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """One row per scheduled bout: date, both fighters' records, bodies and badges, earlier meetings, red's chance to win.

    The chance follows from the fighters' ratings; one without a rating counts as average. Without
    both ids there are neither meetings nor a chance.

    Tables are merged, not broadcast: fighters and their meetings would pass the driver once for each corner.
    """
    fighters = (latest_profiles(profiles).select("id", "wins", "losses", "draws", "height", "reach", parse_date(F.col("dob")).alias("born"))
                .join(fighter_badges(bout_stats, bout_results, profiles).select("id", "badges").hint("merge"), "id", "left")
                .join(fighter_ratings(bout_stats, bout_results).select("id", "strength"), "id", "full"))
    records = opponent_records(bout_stats, bout_results)
    day = latest_card_events(card_events).select("event_id", parse_date(F.col("date")).alias("day")).hint("merge")
    bouts = latest_card_bouts(card_bouts).select("fight_id", "event_id", "division", "title_fight", "r_id", "r_name", "b_id", "b_name").join(day, "event_id", "left")
    for own, other in (("r", "b"), ("b", "r")):
        bouts = bouts.join(fighters.select(*[F.col(c).alias(f"{own}_{c}") for c in fighters.columns]).hint("merge"), f"{own}_id", "left")
        met = records.select(F.col("id").alias(f"{own}_id"), F.col("opp_id").alias(f"{other}_id"), F.col("fights").alias(f"{own}_fights"),
                             F.col("wins").alias(f"{own}_beat"))
        bouts = bouts.join(met.hint("merge"), ["r_id", "b_id"], "left")
    known = F.col("r_id").isNotNull() & F.col("b_id").isNotNull()

    def number(day):
        return F.date_format(day, "yyyyMMdd").cast("int")

    def side(c):
        # Dates as numbers: whole years passed once month and day of birth are reached.
        age = F.floor((number(F.col("day")) - number(F.col(f"{c}_born"))) / 10000).cast("int").alias(f"{c}_age")
        return [f"{c}_id", f"{c}_name", age, *[f"{c}_{x}" for x in ("wins", "losses", "draws", "height", "reach", "badges")],
                F.when(known, F.coalesce(f"{c}_beat", F.lit(0))).alias(f"{c}_beat_other")]
    red, blue = (F.coalesce(f"{c}_strength", F.lit(1.0)) for c in ("r", "b"))
    return bouts.select("fight_id", "event_id", print_date(F.col("day")).alias("date"), "division", "title_fight", *side("r"), *side("b"),
                        F.when(known, F.coalesce("r_fights", F.lit(0))).alias("meetings"), F.when(known, red / (red + blue)).alias("r_win_chance"))
