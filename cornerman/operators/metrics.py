"""Career metrics per fighter from stored fights.

A fight becomes two long rows, one per corner, each carrying the fighter's own
statistics and the opponent's. All 26 metrics then come from one aggregation by
fighter id, with partial aggregation before the shuffle, so a fighter in a large
share of all fights costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cornerman.functions.numbers import r2, r4, round_scaled_even, zero_if_missing
from cornerman.operators.history import latest_bout_stats, latest_results

# Own statistics the metrics read, and the opponent's.
OWN_STATS = ["kd", "sig_str_landed", "sig_str_atmpted", "leg_landed", "body_landed", "ground_landed",
             "td_landed", "td_atmpted", "sub_att", "ctrl"]
OPP_STATS = ["kd", "td_atmpted", "sub_att"]

# Rates are per this many minutes of fight time.
RATE_MINUTES = 15


def _corner(own: str, opp: str) -> Column:
    fields = [F.lit(own).alias("corner"), F.col(f"{own}_id").alias("id"), F.col(f"{opp}_id").alias("opp_id")]
    fields += [F.col(f"{own}_{s}").cast("double").alias(s) for s in OWN_STATS]
    fields += [F.col(f"{opp}_{s}").cast("double").alias(f"opp_{s}") for s in OPP_STATS]
    return F.struct(*fields)


def metric_fights(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """Current fights that can feed the metrics, each with its winner id."""
    winners = latest_results(bout_results).select("fight_id", "winner_id")
    cols = ["fight_id", "method", "total_rounds", "match_time_sec"]
    cols += [f"{c}_{s}" for c in ("r", "b") for s in OWN_STATS] + ["r_id", "b_id"]
    fights = (latest_bout_stats(bout_stats)
              .filter(F.col("method").isNotNull() & F.col("match_time_sec").isNotNull())
              .select(*cols))
    # Both sides are dealt by fight already: merging them shuffles nothing, and no results pass the driver.
    return fights.join(winners.hint("merge"), "fight_id", "left")


def bout_rows(fights: DataFrame) -> DataFrame:
    """Unpivot fights to one row per corner with outcome tests and pace."""
    long = fights.select("fight_id", "method", "total_rounds", "match_time_sec", "winner_id",
                         F.inline(F.array(_corner("r", "b"), _corner("b", "r"))))
    m = F.lower(F.col("method"))
    t = F.col("match_time_sec")
    return long.select(
        "*",
        F.coalesce(F.col("winner_id") == F.col("id"), F.lit(False)).alias("won"),
        m.contains("ko").alias("is_ko"),
        m.contains("submission").alias("is_sub"),
        m.contains("decision").alias("is_dec"),
        F.when(t > 0, zero_if_missing(F.col("sig_str_landed")) / (t / F.lit(60.0))).otherwise(F.lit(0.0)).alias("pace"),
    )


def fighter_bout_rows(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    rows = bout_rows(metric_fights(bout_stats, bout_results))
    return rows.select("fight_id", "corner", "id", "opp_id", "won", "is_ko", "is_sub", "is_dec",
                       "total_rounds", "match_time_sec", "pace")


def career_sums(rows: DataFrame, by: tuple[str, ...] = ("id",), more: tuple[Column, ...] = ()) -> DataFrame:
    """One aggregation by fighter id holding every count and sum the metrics need."""
    z = zero_if_missing
    won, ko, sub, dec = F.col("won"), F.col("is_ko"), F.col("is_sub"), F.col("is_dec")
    five = F.coalesce(F.col("total_rounds") == 5, F.lit(False))
    g = won & ko & F.coalesce(F.col("ground_landed") > 0, F.lit(False))
    return (rows.filter(F.col("id").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("match_time_sec").cast("bigint")).alias("T"),
        F.sum(z(F.col("ctrl"))).alias("s_ctrl"),
        F.sum(z(F.col("leg_landed"))).alias("s_leg"),
        F.sum(z(F.col("body_landed"))).alias("s_body"),
        F.sum(z(F.col("kd"))).alias("s_kd"),
        F.sum(z(F.col("sig_str_atmpted"))).alias("s_sig_att"),
        F.sum(z(F.col("sig_str_landed"))).alias("s_sig_landed"),
        F.sum(z(F.col("sub_att"))).alias("s_sub_att"),
        F.sum(z(F.col("td_landed"))).alias("s_td_landed"),
        F.sum(z(F.col("td_atmpted"))).alias("s_td_att"),
        F.count_if(won & ko).alias("ko_wins"),
        F.count_if(won & sub).alias("sub_wins"),
        F.count_if(~won & ko).alias("ko_losses"),
        F.count_if(~won & sub).alias("sub_losses"),
        F.count_if(won & five).alias("five_wins"),
        F.count_if(won & five & dec).alias("five_dec_wins"),
        F.count_if(g).alias("g_wins"),
        F.sum(F.when(g, z(F.col("ground_landed"))).otherwise(F.lit(0.0))).alias("g_landed"),
        F.stddev_pop("pace").alias("pace_sd"),
        F.sum(z(F.col("opp_kd"))).alias("s_opp_kd"),
        F.sum(z(F.col("opp_td_atmpted"))).alias("s_opp_td_att"),
        F.sum(z(F.col("opp_sub_att"))).alias("s_opp_sub_att"),
        F.sum(F.when(won | (F.lower(F.col("method")) != F.lit("submission")), z(F.col("opp_sub_att")))
              .otherwise(F.lit(0.0))).alias("s_opp_sub_att_def"),
        *more,
    ))


def _ratio(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _per_period(x: Column) -> Column:
    return (x / (F.col("T") / F.lit(60.0))) * F.lit(float(RATE_MINUTES))


def _timed(c: Column) -> Column:
    """Rates are 0 unless the fighter has fight time."""
    return F.when(F.col("T") > 0, c).otherwise(F.lit(0.0))


def career_columns() -> dict[str, Column]:
    n = F.col("n")
    return {
        # counts
        "total_fights": n.cast("bigint"),
        "total_fight_time_sec": F.col("T").cast("bigint"),
        "kd": F.col("s_kd"),
        "strikes_attempted": F.col("s_sig_att"),
        "sub_att": F.col("s_sub_att"),
        "ko_tko_wins": F.col("ko_wins").cast("bigint"),
        "sub_wins": F.col("sub_wins").cast("bigint"),
        "five_round_fights": F.col("five_wins").cast("bigint"),
        "five_round_wins": F.col("five_wins").cast("bigint"),
        "never_submitted": F.when(F.col("sub_losses") == 0, 1).otherwise(0).cast("int"),
        # rates
        "finish_rate": _timed(r2(((F.col("ko_wins") + F.col("sub_wins")) / n) * 100)),
        "ctrl_avg": _timed(r2(_per_period(F.col("s_ctrl")))),
        "leg_landed_avg": _timed(r2(_per_period(F.col("s_leg")))),
        "body_landed_avg": _timed(r2(_per_period(F.col("s_body")))),
        "career_td_acc": _timed(r2(_ratio(F.col("s_td_landed"), F.col("s_td_att")) * 100)),
        "ko_loss_rate": _timed(r2((F.col("ko_losses") / n) * 100)),
        "sig_str_landed_per_sec": _timed(r4(_ratio(F.col("s_sig_landed"), F.col("T")))),
        # finish metrics
        "five_round_win_rate": _timed(r2(_ratio(F.col("five_wins"), F.col("five_wins")) * 100)),
        "five_round_decision_rate": _timed(r2(_ratio(F.col("five_dec_wins"), F.col("five_wins")) * 100)),
        "ground_finish_rate": _timed(r2(_ratio(F.col("g_wins"), F.col("ko_wins")) * 100)),
        "ground_landed_per_tko": _timed(r2(_ratio(F.col("g_landed"), F.col("ko_wins")))),
        "splm_std": _timed(round_scaled_even(F.coalesce(F.col("pace_sd"), F.lit(0.0)))),
        # defence
        "kd_received_avg": _timed(r2(_per_period(F.col("s_opp_kd")))),
        "td_attempts_received_avg": _timed(r2(_per_period(F.col("s_opp_td_att")))),
        "sub_att_received_avg": _timed(r2(_per_period(F.col("s_opp_sub_att")))),
        "sub_def": _timed(r2(_ratio(F.col("s_opp_sub_att_def"), F.col("s_opp_sub_att")) * 100)),
    }


COUNT_COLUMNS = ["total_fights", "total_fight_time_sec", "kd", "strikes_attempted", "sub_att", "ko_tko_wins",
                 "sub_wins", "five_round_fights", "five_round_wins", "never_submitted"]
RATE_COLUMNS = ["finish_rate", "ctrl_avg", "leg_landed_avg", "body_landed_avg", "career_td_acc", "ko_loss_rate",
                "sig_str_landed_per_sec"]
FINISH_COLUMNS = ["five_round_win_rate", "five_round_decision_rate", "ground_finish_rate", "ground_landed_per_tko",
                  "splm_std"]
DEFENSE_COLUMNS = ["kd_received_avg", "td_attempts_received_avg", "sub_att_received_avg", "sub_def"]


def career_metrics(bout_stats: DataFrame, bout_results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Selected career metrics (all 26 by default) per fighter with a stored fight."""
    sums = career_sums(bout_rows(metric_fights(bout_stats, bout_results)))
    exprs = career_columns()
    cols = columns or list(exprs)
    return sums.select("id", *[exprs[c].alias(c) for c in cols])


def career_counts(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    return career_metrics(bout_stats, bout_results, COUNT_COLUMNS)


def career_rates(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    return career_metrics(bout_stats, bout_results, RATE_COLUMNS)


def career_finish_metrics(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    return career_metrics(bout_stats, bout_results, FINISH_COLUMNS)


def career_defense_metrics(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    return career_metrics(bout_stats, bout_results, DEFENSE_COLUMNS)


def suspicious_takedowns(bout_stats: DataFrame, limit: float = 10) -> DataFrame:
    """Corners with more takedown attempts than `limit`; they still count in the metrics."""
    fights = latest_bout_stats(bout_stats)
    corners = fights.select("fight_id", F.inline(F.array(
        F.struct(F.lit("r").alias("corner"), F.col("r_id").alias("id"), F.col("r_td_atmpted").alias("attempts")),
        F.struct(F.lit("b").alias("corner"), F.col("b_id").alias("id"), F.col("b_td_atmpted").alias("attempts")),
    )))
    return corners.filter(~F.isnan("attempts") & (F.col("attempts") > F.lit(float(limit))))


# Reference SQL (DuckDB) for the long form and the career metrics.
def _corner_sql(own: str, opp: str) -> str:
    own_cols = ", ".join(f"{own}_{s}::DOUBLE AS {s}" for s in OWN_STATS)
    opp_cols = ", ".join(f"{opp}_{s}::DOUBLE AS opp_{s}" for s in OPP_STATS)
    return (f"SELECT fight_id, '{own}' AS corner, {own}_id AS id, {opp}_id AS opp_id, method, total_rounds, "
            f"match_time_sec, winner_id, {own_cols}, {opp_cols} FROM f")


BOUT_ROWS_SQL = f"""
WITH s AS (SELECT * FROM bout_stats QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1),
r AS (SELECT fight_id, winner_id FROM bout_results
      QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1),
f AS (SELECT s.*, r.winner_id FROM s LEFT JOIN r USING (fight_id)
      WHERE method IS NOT NULL AND match_time_sec IS NOT NULL),
l AS ({_corner_sql('r', 'b')} UNION ALL {_corner_sql('b', 'r')})
SELECT *, coalesce(winner_id = id, false) AS won,
       contains(lower(method), 'ko') AS is_ko, contains(lower(method), 'submission') AS is_sub,
       contains(lower(method), 'decision') AS is_dec,
       CASE WHEN match_time_sec > 0
            THEN coalesce(CASE WHEN isnan(sig_str_landed) THEN NULL ELSE sig_str_landed END, 0) / (match_time_sec / 60.0)
            ELSE 0 END AS pace
FROM l
"""

FIGHTER_BOUT_ROWS_SQL = f"""
SELECT fight_id, corner, id, opp_id, won, is_ko, is_sub, is_dec, total_rounds, match_time_sec, pace
FROM ({BOUT_ROWS_SQL})
"""


def _z(c: str) -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0)"


def _r(x: str, places: int = 2) -> str:
    return f"printf('%.{places}f', {x})::DOUBLE"


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) ELSE 0 END)"


def _per15(x: str) -> str:
    return f"(({x}) / (T / 60.0)) * 15"


CAREER_SUMS_SQL = f"""
SELECT id, count(*) AS n, sum(match_time_sec)::BIGINT AS T,
  sum({_z('ctrl')}) AS s_ctrl, sum({_z('leg_landed')}) AS s_leg, sum({_z('body_landed')}) AS s_body,
  sum({_z('kd')}) AS s_kd, sum({_z('sig_str_atmpted')}) AS s_sig_att, sum({_z('sig_str_landed')}) AS s_sig_landed,
  sum({_z('sub_att')}) AS s_sub_att, sum({_z('td_landed')}) AS s_td_landed, sum({_z('td_atmpted')}) AS s_td_att,
  count(*) FILTER (won AND is_ko) AS ko_wins, count(*) FILTER (won AND is_sub) AS sub_wins,
  count(*) FILTER (NOT won AND is_ko) AS ko_losses, count(*) FILTER (NOT won AND is_sub) AS sub_losses,
  count(*) FILTER (won AND total_rounds = 5) AS five_wins,
  count(*) FILTER (won AND total_rounds = 5 AND is_dec) AS five_dec_wins,
  count(*) FILTER (won AND is_ko AND ground_landed > 0) AS g_wins,
  coalesce(sum({_z('ground_landed')}) FILTER (won AND is_ko AND ground_landed > 0), 0) AS g_landed,
  stddev_pop(pace) AS pace_sd,
  sum({_z('opp_kd')}) AS s_opp_kd, sum({_z('opp_td_atmpted')}) AS s_opp_td_att,
  sum({_z('opp_sub_att')}) AS s_opp_sub_att,
  coalesce(sum({_z('opp_sub_att')}) FILTER (won OR lower(method) <> 'submission'), 0) AS s_opp_sub_att_def
FROM ({BOUT_ROWS_SQL}) WHERE id IS NOT NULL GROUP BY id
"""


def _t(x: str) -> str:
    return f"CASE WHEN T > 0 THEN {x} ELSE 0 END"


CAREER_SQL_COLUMNS = {
    "total_fights": "n::BIGINT", "total_fight_time_sec": "T::BIGINT", "kd": "s_kd",
    "strikes_attempted": "s_sig_att", "sub_att": "s_sub_att", "ko_tko_wins": "ko_wins::BIGINT",
    "sub_wins": "sub_wins::BIGINT", "five_round_fights": "five_wins::BIGINT", "five_round_wins": "five_wins::BIGINT",
    "never_submitted": "CASE WHEN sub_losses = 0 THEN 1 ELSE 0 END::INTEGER",
    "finish_rate": _t(_r("((ko_wins + sub_wins) / n) * 100")),
    "ctrl_avg": _t(_r(_per15("s_ctrl"))), "leg_landed_avg": _t(_r(_per15("s_leg"))),
    "body_landed_avg": _t(_r(_per15("s_body"))),
    "career_td_acc": _t(_r(_div("s_td_landed", "s_td_att") + " * 100")),
    "ko_loss_rate": _t(_r("(ko_losses / n) * 100")),
    "sig_str_landed_per_sec": _t(_r(_div("s_sig_landed", "T"), 4)),
    "five_round_win_rate": _t(_r(_div("five_wins", "five_wins") + " * 100")),
    "five_round_decision_rate": _t(_r(_div("five_dec_wins", "five_wins") + " * 100")),
    "ground_finish_rate": _t(_r(_div("g_wins", "ko_wins") + " * 100")),
    "ground_landed_per_tko": _t(_r(_div("g_landed", "ko_wins"))),
    "splm_std": _t("round_even(coalesce(pace_sd, 0) * 100, 0) / 100"),
    "kd_received_avg": _t(_r(_per15("s_opp_kd"))),
    "td_attempts_received_avg": _t(_r(_per15("s_opp_td_att"))),
    "sub_att_received_avg": _t(_r(_per15("s_opp_sub_att"))),
    "sub_def": _t(_r(_div("s_opp_sub_att_def", "s_opp_sub_att") + " * 100")),
}


def career_sql(columns: list[str]) -> str:
    cols = ", ".join(f"({CAREER_SQL_COLUMNS[c]})::{'BIGINT' if c in _LONGS else 'INTEGER' if c == 'never_submitted' else 'DOUBLE'} AS {c}" for c in columns)
    return f"SELECT id, {cols} FROM ({CAREER_SUMS_SQL})"


_LONGS = {"total_fights", "total_fight_time_sec", "ko_tko_wins", "sub_wins", "five_round_fights", "five_round_wins"}

CAREER_COUNTS_SQL = career_sql(COUNT_COLUMNS)
CAREER_RATES_SQL = career_sql(RATE_COLUMNS)
CAREER_FINISH_METRICS_SQL = career_sql(FINISH_COLUMNS)
CAREER_DEFENSE_METRICS_SQL = career_sql(DEFENSE_COLUMNS)
CAREER_METRICS_SQL = career_sql(list(CAREER_SQL_COLUMNS))

SUSPICIOUS_TAKEDOWNS_SQL = """
WITH s AS (SELECT * FROM bout_stats QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1)
SELECT fight_id, 'r' AS corner, r_id AS id, r_td_atmpted AS attempts FROM s WHERE r_td_atmpted > 10 AND NOT isnan(r_td_atmpted)
UNION ALL
SELECT fight_id, 'b', b_id, b_td_atmpted FROM s WHERE b_td_atmpted > 10 AND NOT isnan(b_td_atmpted)
"""
