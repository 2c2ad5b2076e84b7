"""How fighters' careers went over time, and whom they met.

Fights are first added up per fighter and day, or per fighter and opponent. A fighter in a
large share of all fights then has as many rows as there are days, or as many as opponents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cornerman import schemas
from cornerman.functions.dates import parse_date, print_date
from cornerman.operators import metrics as M
from cornerman.operators.history import (FIGHT_DATES_ATTACHED_SQL, PARSE_DATE_SQL, fight_dates_attached, latest_bout_stats, latest_card_bouts,
                                         latest_profiles, latest_results)
from cornerman.operators.metrics import FIGHTER_BOUT_ROWS_SQL


def dated_bouts(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """One row per corner of each current fight that feeds the metrics, with its day and whether it was won.

    The day is the result's date, else the fight's own; null when neither can be read.
    """
    results = latest_results(bout_results).select("fight_id", "winner_id", F.col("date").alias("result_date"))
    fights = latest_bout_stats(bout_stats).where("method is not null and match_time_sec is not null")
    corners = F.inline(F.array(*[F.struct(F.lit(own).alias("corner"), F.col(f"{own}_id").alias("id"), F.col(f"{opp}_id").alias("opp_id"))
                                 for own, opp in (("r", "b"), ("b", "r"))]))
    return (fights.join(results.hint("merge"), "fight_id", "left")
            .withColumn("day", F.coalesce(parse_date(F.col("result_date")), parse_date(F.col("date"))))
            .select("fight_id", "day", "winner_id", "division", "method", corners)
            .withColumn("won", F.coalesce(F.col("winner_id") == F.col("id"), F.lit(False))))


def career_timeline(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """Record, winning streak and days since the last fight, as they stood before each fight.

    Fights of one day do not count for each other. Undated fights have no place in time: they
    count for none and get nulls.
    """
    bouts = dated_bouts(bout_stats, bout_results).where("id is not null")
    days = (bouts.where("day is not null").groupBy("id", "day")
            .agg(F.count("*").alias("fights"), F.count_if("won").alias("wins")))
    until = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Wins up to the last day with a fight that was not won do not belong to the streak.
    broken = F.when(F.col("wins") < F.col("fights"), F.col("wins_until"))
    standing = (days.withColumn("wins_until", F.sum("wins").over(until)).select(
        "id", "day",
        F.coalesce(F.sum("fights").over(before), F.lit(0)).alias("fights_before"),
        F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("wins_before"),
        F.coalesce(F.max(broken).over(before), F.lit(0)).alias("wins_broken"),
        F.datediff("day", F.max("day").over(before)).alias("days_since_last")))
    return (bouts.join(standing, ["id", "day"], "left")
            .select("fight_id", "corner", "id", print_date(F.col("day")).alias("date"), "fights_before", "wins_before",
                    (F.col("wins_before") - F.col("wins_broken")).alias("win_streak"), "days_since_last"))


def opponent_records(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """Per fighter and opponent, how often they fought and how often the fighter won."""
    return (dated_bouts(bout_stats, bout_results).where("id is not null and opp_id is not null")
            .groupBy("id", "opp_id").agg(F.count("*").alias("fights"), F.count_if("won").alias("wins")))


def common_opponents(card_bouts: DataFrame, bout_stats: DataFrame, bout_results: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per scheduled bout, the opponents both fighters have met and each one's record against them.

    The opponents of the fighter who has met fewer are looked up among the other's, so a bout
    costs no more than its less experienced fighter.
    """
    records = opponent_records(bout_stats, bout_results)
    met = records.groupBy("id").agg(F.count("*").alias("met"))
    bouts = latest_card_bouts(card_bouts).select("fight_id", "r_id", "b_id")
    for corner in ("r", "b"):
        bouts = bouts.join(met.select(F.col("id").alias(f"{corner}_id"), F.col("met").alias(f"{corner}_met")), f"{corner}_id")
    red_asks = F.col("r_met") <= F.col("b_met")
    asked = bouts.select("fight_id", "r_id", "b_id", red_asks.alias("red_asks"), F.when(red_asks, F.col("r_id")).otherwise(F.col("b_id")).alias("few"),
                         F.when(red_asks, F.col("b_id")).otherwise(F.col("r_id")).alias("many"))
    few = records.select(F.col("id").alias("few"), "opp_id", F.struct("fights", "wins").alias("of_few"))
    many = records.select(F.col("id").alias("many"), "opp_id", F.struct("fights", "wins").alias("of_many"))
    shared = (asked.join(few, "few").where("opp_id <> r_id and opp_id <> b_id").join(many, ["many", "opp_id"])
              .withColumn("r", F.when(F.col("red_asks"), F.col("of_few")).otherwise(F.col("of_many")))
              .withColumn("b", F.when(F.col("red_asks"), F.col("of_many")).otherwise(F.col("of_few"))))
    names = latest_profiles(profiles).select(F.col("id").alias("opp_id"), F.col("name").alias("opp_name"))
    return shared.join(names, "opp_id", "left").select(
        "fight_id", "opp_id", "r_id", "b_id", "opp_name", F.col("r.fights").alias("r_fights"), F.col("r.wins").alias("r_wins"),
        F.col("b.fights").alias("b_fights"), F.col("b.wins").alias("b_wins"))


def prefight_metrics(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """All career metrics of a fighter as they stood before each fight.

    Only fights of earlier days count. Before the first one all metrics are 0; undated fights
    count for none and get nulls.
    """
    dates = fight_dates_attached(bout_stats, bout_results).select("fight_id", "date")
    rows = M.bout_rows(M.metric_fights(bout_stats, bout_results)).where("id is not null").join(dates, "fight_id", "left")
    pace = F.sum("pace").alias("pace_sum"), F.sum(F.col("pace") * F.col("pace")).alias("pace_squares")
    days = M.career_sums(rows.where("date is not null"), ("id", "date"), pace).drop("pace_sd")
    before = Window.partitionBy("id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select("id", "date", *[F.sum(c).over(before).alias(c) for c in days.columns if c not in ("id", "date")])
    mean = F.col("pace_sum") / F.col("n")
    spread = F.sqrt(F.greatest(F.lit(0.0), F.col("pace_squares") / F.col("n") - mean * mean))
    columns, fields = M.career_columns(), schemas.DEFENSE_METRICS + schemas.OFFENSE_METRICS
    standing = sums.withColumn("pace_sd", spread).select("id", "date", *[
        F.when(F.col("n").isNull(), F.lit(0)).otherwise(columns[name]).cast(kind).alias(name) for name, kind in fields])
    return (rows.select("fight_id", "corner", "id", "date", "won").join(standing, ["id", "date"], "left")
            .select("fight_id", "corner", "id", "date", "won", *schemas.names(fields)))


STANDING_METRICS = M.RATE_COLUMNS + M.FINISH_COLUMNS + M.DEFENSE_COLUMNS


def fighter_divisions(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """The division of each fighter's latest fight that has one; undated fights come before all others."""
    dates = fight_dates_attached(bout_stats, bout_results).select("fight_id", F.col("date").alias("day"))
    fights = latest_bout_stats(bout_stats, keep_seq=True).where("division is not null").join(dates, "fight_id")
    return (fights.select(F.explode(F.array("r_id", "b_id")).alias("id"), "division", "day", "seq").where("id is not null")
            .groupBy("id").agg(F.max_by("division", F.struct("day", "seq")).alias("division")))


def division_standings(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """Per fighter and career metric: its value and the share of the division's others with a lower one.

    Fighters are counted per value first. Metrics are rounded, so the ranking of a division
    goes over its values, not its fighters.
    """
    metrics = M.career_metrics(bout_stats, bout_results, STANDING_METRICS).join(fighter_divisions(bout_stats, bout_results), "id")
    rows = metrics.select("id", "division", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                              for m in STANDING_METRICS])))
    board = Window.partitionBy("division", "metric")
    lower = board.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    values = (rows.groupBy("division", "metric", "value").agg(F.count("*").alias("n"))
              .select("division", "metric", "value", F.sum("n").over(board).alias("fighters"), F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("lower")))
    share = F.when(F.col("fighters") > 1, F.col("lower") / (F.col("fighters") - 1)).otherwise(0.0)
    return rows.join(values, ["division", "metric", "value"]).select("id", "metric", "division", "value", "fighters", share.alias("percentile"))


# Reference SQL (DuckDB): every fight compared with all earlier ones of its fighter.
_DATED_ROWS = f"""
SELECT b.fight_id, b.corner, b.id, b.won, coalesce({PARSE_DATE_SQL.format(c='r.date')}, {PARSE_DATE_SQL.format(c='s.date')}) AS day
FROM ({FIGHTER_BOUT_ROWS_SQL}) b
JOIN (SELECT * FROM bout_stats QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1) s USING (fight_id)
LEFT JOIN (SELECT * FROM bout_results QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1) r USING (fight_id)
WHERE b.id IS NOT NULL
"""

CAREER_TIMELINE_SQL = f"""
WITH bouts AS MATERIALIZED ({_DATED_ROWS}),
lost AS (SELECT a.fight_id, a.corner, max(e.day) AS day FROM bouts a JOIN bouts e ON e.id = a.id AND e.day < a.day AND NOT e.won GROUP BY ALL)
SELECT a.fight_id, a.corner, a.id, strftime(a.day, '%Y/%m/%d') AS date,
       CASE WHEN a.day IS NOT NULL THEN count(e.day) END AS fights_before,
       CASE WHEN a.day IS NOT NULL THEN count(e.day) FILTER (e.won) END AS wins_before,
       CASE WHEN a.day IS NOT NULL THEN count(e.day) FILTER (e.won AND (l.day IS NULL OR e.day > l.day)) END AS win_streak,
       date_diff('day', max(e.day), a.day) AS days_since_last
FROM bouts a LEFT JOIN bouts e ON e.id = a.id AND e.day < a.day
LEFT JOIN lost l ON l.fight_id = a.fight_id AND l.corner = a.corner
GROUP BY a.fight_id, a.corner, a.id, a.day
"""

COMMON_OPPONENTS_SQL = f"""
WITH bouts AS ({FIGHTER_BOUT_ROWS_SQL}),
records AS (SELECT id, opp_id, count(*) AS fights, count(*) FILTER (won) AS wins FROM bouts GROUP BY ALL),
cards AS (SELECT * FROM card_bouts QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1),
names AS (SELECT * FROM fighter_profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.fight_id, r.opp_id, c.r_id, c.b_id, n.name AS opp_name, r.fights AS r_fights, r.wins AS r_wins, b.fights AS b_fights, b.wins AS b_wins
FROM cards c JOIN records r ON r.id = c.r_id JOIN records b ON b.id = c.b_id AND b.opp_id = r.opp_id LEFT JOIN names n ON n.id = r.opp_id
WHERE r.opp_id NOT IN (c.r_id, c.b_id)
"""

DIVISION_STANDINGS_SQL = f"""
WITH s AS (SELECT * FROM bout_stats QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1),
f AS (SELECT unnest([r_id, b_id]) AS id, division, d.date, seq FROM s JOIN ({FIGHT_DATES_ATTACHED_SQL}) d USING (fight_id) WHERE division IS NOT NULL),
latest AS (SELECT id, division FROM f WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, seq DESC) = 1),
v AS (UNPIVOT ({M.career_sql(STANDING_METRICS)}) ON {", ".join(STANDING_METRICS)} INTO NAME metric VALUE value)
SELECT id, metric, division, value, count(*) OVER (PARTITION BY division, metric) AS fighters,
       percent_rank() OVER (PARTITION BY division, metric ORDER BY value) AS percentile
FROM v JOIN latest USING (id)
"""
