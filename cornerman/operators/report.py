"""The comprehensive fighter table: profile, career metrics and badges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from cornerman import schemas
from cornerman.operators.badges import CATALOGUE, LABELS, Rule, badge_string
from cornerman.operators.history import latest_profiles
from cornerman.operators.metrics import career_metrics


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null numbers become 0 and null strings ''; NaN counts as missing too."""
    cols = []
    for f in df.schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            col = F.coalesce(F.nanvl(col, F.lit(None).cast(f.dataType)), F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.NumericType):
            col = F.coalesce(col, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            col = F.coalesce(col, F.lit(""))
        cols.append(col.alias(f.name))
    return df.select(cols)


def stats_combined(bout_stats: DataFrame, bout_results: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every current profile with defensive then offensive metrics, zero-filled.

    Fighters with fights but no profile drop out; profiles without fights get zeros.
    """
    metrics = career_metrics(bout_stats, bout_results)
    joined = latest_profiles(profiles).join(metrics.hint("merge"), "id", "left")
    out = joined.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STATS_COMBINED.fields])
    return fill_defaults(out)


def fighter_badges(bout_stats: DataFrame, bout_results: DataFrame, profiles: DataFrame,
                   rules: list[Rule] = CATALOGUE) -> DataFrame:
    return stats_combined(bout_stats, bout_results, profiles).select("id", badge_string(rules).alias("badges"))


def fighter_report(bout_stats: DataFrame, bout_results: DataFrame, profiles: DataFrame,
                   rules: list[Rule] = CATALOGUE) -> DataFrame:
    """Combined statistics plus the badge string ('' when none)."""
    stats = stats_combined(bout_stats, bout_results, profiles)
    return stats.select("*", F.coalesce(badge_string(rules), F.lit("")).alias("badges"))


def _combined_sql() -> str:
    from cornerman.operators.metrics import CAREER_METRICS_SQL

    cols = []
    for f in schemas.STATS_COMBINED.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            cols.append(f"coalesce({f.name}, '') AS {f.name}")
        elif isinstance(t, T.DoubleType):
            cols.append(f"coalesce(CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END, 0)::DOUBLE AS {f.name}")
        elif isinstance(t, T.LongType):
            cols.append(f"coalesce({f.name}, 0)::BIGINT AS {f.name}")
        else:
            cols.append(f"coalesce({f.name}, 0)::INTEGER AS {f.name}")
    return f"""
WITH p AS (SELECT * EXCLUDE (seq) FROM fighter_profiles
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
     m AS ({CAREER_METRICS_SQL})
SELECT {", ".join(cols)} FROM p LEFT JOIN m USING (id)
"""


# Reference SQL (DuckDB) for the combined statistics, badges and report.
FIGHTER_STATS_COMBINED_SQL = _combined_sql()


def _badges_sql() -> str:
    def ratio(a, b, t):
        return f"({b} <> 0 AND {a} / {b} > {t})"
    rules = [
        ("KO Creamer", f"wins > 0 AND {ratio('ko_tko_wins', 'wins', 0.22)} AND {ratio('kd', 'strikes_attempted', 0.0018)} AND splm < 7.0"),
        ("Bakers Dozen", "wins > 0 AND splm > 4.7 AND splm_std < 35.0 AND total_fights >= 5"),
        ("Russian Bear", "wins > 0 AND td_avg > 2.3 AND career_td_acc > 38 AND ctrl_avg > 180 AND total_fights >= 5"),
        ("Pie-thon", f"wins > 0 AND {ratio('sub_wins', 'wins', 0.13)} AND {ratio('sub_att', 'total_fights', 0.46)} AND total_fights >= 5"),
        ("Doughmaker", "wins > 0 AND ground_finish_rate > 55 AND ground_landed_per_tko > 15 AND ctrl_avg > 150 AND total_fights >= 5 AND ko_tko_wins > 0"),
        ("Kickin’ Pot Pie", "wins > 0 AND (leg_landed_avg > 24.6 OR body_landed_avg > 25.5) AND leg_landed_avg + body_landed_avg > 50 AND ko_tko_wins > 2 AND total_fights >= 5"),
        ("Greasy", "td_def > 82 AND td_attempts_received_avg < 10"),
        ("Can’t Touch This", "str_def > 59 AND sapm < 3.1 AND total_fights >= 5"),
        ("Iron Chin", "kd_received_avg < 0.15 AND ko_loss_rate < 4 AND total_fights >= 5"),
        ("Locksmith", "sub_att_received_avg * total_fights >= 1 AND sub_att_received_avg * total_fights <= 18 AND never_submitted = 1 AND total_fights >= 8"),
        ("The Dogwalker", f"total_fights >= 5 AND {ratio('total_fight_time_sec', 'total_fights', 160)} AND sig_str_landed_per_sec > 0.23"),
        ("Champ Rounds", "five_round_fights >= 1 AND five_round_win_rate > 25 AND five_round_decision_rate > 5 AND five_round_wins >= 1"),
    ]
    parts = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for label, cond in rules)
    return f"nullif(concat_ws(',', {parts}), '')"


BADGE_STRING_SQL = _badges_sql()
FIGHTER_BADGES_SQL = f"SELECT id, {BADGE_STRING_SQL} AS badges FROM ({FIGHTER_STATS_COMBINED_SQL})"
FIGHTER_REPORT_SQL = f"SELECT *, coalesce({BADGE_STRING_SQL}, '') AS badges FROM ({FIGHTER_STATS_COMBINED_SQL})"
BADGE_HOLDERS_SQL = f"""
SELECT id, badges FROM ({FIGHTER_BADGES_SQL})
WHERE list_contains(list_transform(string_split(coalesce(badges, ''), ','), lambda t: trim(t)), 'Bakers Dozen')
"""


def _distribution_sql() -> str:
    cat = " UNION ALL ".join(f"SELECT {i + 1} AS position, '{label}' AS Badge" for i, label in enumerate(LABELS))
    return f"""
WITH b AS ({FIGHTER_BADGES_SQL}),
     t AS (SELECT list_transform(string_split(coalesce(badges, ''), ','), lambda x: trim(x)) AS toks FROM b),
     c AS ({cat}),
     n AS (SELECT count(*) AS total FROM b)
SELECT c.position::INTEGER AS position, c.Badge,
       (SELECT count(*) FROM t WHERE list_contains(t.toks, c.Badge))::BIGINT AS Count,
       CASE WHEN n.total > 0 THEN printf('%.2f', (SELECT count(*) FROM t WHERE list_contains(t.toks, c.Badge)) / n.total * 100)::DOUBLE
            ELSE 0 END AS Percentage
FROM c, n
"""


# Reference SQL (DuckDB) for the badge distribution.
BADGE_DISTRIBUTION_SQL = _distribution_sql()
