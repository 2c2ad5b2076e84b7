"""How fights end: base rates per division and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cornerman.operators.history import FIGHT_DATES_ATTACHED_SQL, fight_dates_attached, latest_bout_stats

# Looked for in the method, in this order; a method with none of them is "other".
OUTCOMES = ("ko", "submission", "decision")


def outcome_cube(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """Fights, their share and mean last round per division, year and outcome, with all totals.

    A row with `all_divisions`, `all_years` or `all_outcomes` is a total over that column; a null
    without it stands for fights with no division or date. Fights are counted once per combination
    before the totals, so these cost the same however many fights there are.
    """
    method = F.lower("method")
    outcome = F.coalesce(*[F.when(method.contains(o), o) for o in OUTCOMES], F.lit("other"))
    years = fight_dates_attached(bout_stats, bout_results).select("fight_id", F.substring("date", 1, 4).cast("int").alias("year"))
    counts = (latest_bout_stats(bout_stats).where("method is not null").join(years, "fight_id")
              .groupBy("division", "year", outcome.alias("outcome"))
              .agg(F.count("*").alias("n"), F.sum("finish_round").alias("rounds"), F.count("finish_round").alias("with_round")))
    levels = counts.cube("division", "year", "outcome").agg(
        *[(F.grouping(c) == 1).alias(f"all_{c}s") for c in ("division", "year", "outcome")],
        F.sum("n").alias("fights"), F.try_divide(F.sum("rounds"), F.sum("with_round")).alias("avg_finish_round"))
    same = Window.partitionBy("division", "year", "all_divisions", "all_years")
    total = F.max(F.when(F.col("all_outcomes"), F.col("fights"))).over(same)
    return levels.select("division", "year", "outcome", "all_divisions", "all_years", "all_outcomes", "fights",
                         (F.col("fights") / total).alias("share"), "avg_finish_round")


# Reference SQL (DuckDB): totals straight from the fights.
OUTCOME_CUBE_SQL = f"""
WITH f AS (
  SELECT s.division, left(d.date, 4)::INTEGER AS year, s.finish_round,
         CASE WHEN lower(method) LIKE '%ko%' THEN 'ko' WHEN lower(method) LIKE '%submission%' THEN 'submission'
              WHEN lower(method) LIKE '%decision%' THEN 'decision' ELSE 'other' END AS outcome
  FROM (SELECT * FROM bout_stats QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1) s
  JOIN ({FIGHT_DATES_ATTACHED_SQL}) d USING (fight_id) WHERE s.method IS NOT NULL),
c AS (
  SELECT division, year, outcome, grouping(division) = 1 AS all_divisions, grouping(year) = 1 AS all_years,
         grouping(outcome) = 1 AS all_outcomes, count(*) AS fights, avg(finish_round) AS avg_finish_round
  FROM f GROUP BY CUBE (division, year, outcome))
SELECT c.division, c.year, c.outcome, c.all_divisions, c.all_years, c.all_outcomes, c.fights,
       c.fights / t.fights AS share, c.avg_finish_round
FROM c JOIN c t ON t.all_outcomes AND t.all_divisions = c.all_divisions AND t.all_years = c.all_years
  AND t.division IS NOT DISTINCT FROM c.division AND t.year IS NOT DISTINCT FROM c.year
"""
