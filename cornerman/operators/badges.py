"""Rule-based fighter labels ("badges") and their audits.

Each rule is a conjunction of threshold terms over the rounded, zero-filled
combined statistics. Rules are data: a label and a predicate builder, so a
catalogue can be replaced without touching the operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from cornerman.functions.numbers import r2
from cornerman.functions.text import strip

Rule = tuple[str, Callable[[], Column]]


def c(name: str) -> Column:
    return F.col(name)


def ratio_gt(a: str, b: str, threshold: float) -> Column:
    """a / b > threshold, false when b is 0."""
    return F.coalesce((c(b) != 0) & (F.try_divide(c(a), c(b)) > threshold), F.lit(False))


def all_of(*terms: Column) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return F.coalesce(out, F.lit(False))


def _n() -> Column:
    return c("total_fights")


# The badge catalogue, in award order. Labels use U+2019 apostrophes.
CATALOGUE: list[Rule] = [
    ("KO Creamer", lambda: all_of(c("wins") > 0, ratio_gt("ko_tko_wins", "wins", 0.22),
                                  ratio_gt("kd", "strikes_attempted", 0.0018), c("splm") < 7.0)),
    ("Bakers Dozen", lambda: all_of(c("wins") > 0, c("splm") > 4.7, c("splm_std") < 35.0, _n() >= 5)),
    ("Russian Bear", lambda: all_of(c("wins") > 0, c("td_avg") > 2.3, c("career_td_acc") > 38,
                                    c("ctrl_avg") > 180, _n() >= 5)),
    ("Pie-thon", lambda: all_of(c("wins") > 0, ratio_gt("sub_wins", "wins", 0.13),
                                ratio_gt("sub_att", "total_fights", 0.46), _n() >= 5)),
    ("Doughmaker", lambda: all_of(c("wins") > 0, c("ground_finish_rate") > 55, c("ground_landed_per_tko") > 15,
                                  c("ctrl_avg") > 150, _n() >= 5, c("ko_tko_wins") > 0)),
    ("Kickin’ Pot Pie", lambda: all_of(c("wins") > 0,
                                         (c("leg_landed_avg") > 24.6) | (c("body_landed_avg") > 25.5),
                                         (c("leg_landed_avg") + c("body_landed_avg")) > 50,
                                         c("ko_tko_wins") > 2, _n() >= 5)),
    ("Greasy", lambda: all_of(c("td_def") > 82, c("td_attempts_received_avg") < 10)),
    ("Can’t Touch This", lambda: all_of(c("str_def") > 59, c("sapm") < 3.1, _n() >= 5)),
    ("Iron Chin", lambda: all_of(c("kd_received_avg") < 0.15, c("ko_loss_rate") < 4, _n() >= 5)),
    ("Locksmith", lambda: all_of(c("sub_att_received_avg") * _n() >= 1, c("sub_att_received_avg") * _n() <= 18,
                                 c("never_submitted") == 1, _n() >= 8)),
    ("The Dogwalker", lambda: all_of(_n() >= 5, ratio_gt("total_fight_time_sec", "total_fights", 160),
                                     c("sig_str_landed_per_sec") > 0.23)),
    ("Champ Rounds", lambda: all_of(c("five_round_fights") >= 1, c("five_round_win_rate") > 25,
                                    c("five_round_decision_rate") > 5, c("five_round_wins") >= 1)),
]

LABELS = [label for label, _ in CATALOGUE]


def badge_string(rules: list[Rule] = CATALOGUE) -> Column:
    """Matching labels joined with ',' in rule order; null when none match."""
    joined = F.concat_ws(",", *[F.when(pred(), F.lit(label)) for label, pred in rules])
    return F.when(joined != "", joined)


def assign_badges(stats: DataFrame, rules: list[Rule] = CATALOGUE) -> DataFrame:
    return stats.select("id", badge_string(rules).alias("badges"))


def badge_tokens(badges: Column) -> Column:
    """Trimmed tokens of a comma-joined badge string; empty for null."""
    return F.transform(F.split(F.coalesce(badges, F.lit("")), ","), lambda t: strip(t))


def badge_distribution(badges: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Holders per catalogue badge, zero counts included, and their share of all rows.

    One pass: a single aggregation counts every label at once, then the one
    result row is unpivoted into catalogue order.
    """
    tokens = badges.select(badge_tokens(F.col("badges")).alias("t"))
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.array_contains("t", F.lit(label))).alias(f"c{i}") for i, label in enumerate(labels)]
    counts = tokens.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("Badge"),
                              F.col(f"c{i}").cast("bigint").alias("Count")) for i, label in enumerate(labels)])
    out = counts.select("total", F.inline(rows))
    pct = F.when(F.col("total") > 0, r2(F.col("Count") / F.col("total") * 100)).otherwise(F.lit(0.0))
    return out.select(F.col("position").cast("int"), "Badge", "Count", pct.alias("Percentage"))


def badge_holders(badges: DataFrame, label: str = "Bakers Dozen") -> DataFrame:
    return badges.filter(F.array_contains(badge_tokens(F.col("badges")), F.lit(label))).select("id", "badges")

