"""The four-fight worked example pins every career metric; properties check corner
swaps and repeated rows."""

import pytest
from pyspark.sql import functions as F

from cornerman import schemas
from cornerman.operators import metrics as M
from cornerman.operators.report import fighter_report

from rows import fight, result

# Made-up fights: corners list kd, sig landed, sig attempted, leg, body, ground,
# td attempted, td landed, sub attempts, control seconds.
FIGHTS = [
    fight("f1", "A", "B", (1, 20, 40, 4, 6, 8, 2, 1, 0, 60), (0, 10, 30, 2, 3, 0, 1, 0, 1, 0),
          method="KO/TKO", rounds=3, seconds=120),
    fight("f2", "C", "A", (0, 30, 70, 5, 5, 0, 12, 3, 2, 120), (0, 40, 80, 10, 8, 0, 2, 1, 0, None),
          method="Decision - Split", rounds=5, seconds=300),
    fight("f3", "A", "C", (0, 9, 20, 1, 1, 0, 0, 0, 0, 0), (0, 6, 10, 0, 2, 3, 2, 2, 2, 90),
          method="Submission", rounds=5, seconds=180),
    fight("f4", "D", "B", (1, 2, 3, 0, 0, 0, 1, 1, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
          method="KO/TKO", rounds=None, seconds=0),
]
RESULTS = [result("f1", "A"), result("f2", "A"), result("f3", "C")]

EXPECTED = {
    "total_fights": (3, 2, 2, 1), "total_fight_time_sec": (600, 120, 480, 0),
    "finish_rate": (33.33, 0, 50, 0), "ctrl_avg": (90, 0, 393.75, 0),
    "leg_landed_avg": (22.5, 15, 9.38, 0), "body_landed_avg": (22.5, 22.5, 13.12, 0),
    "kd": (1, 0, 0, 1), "strikes_attempted": (140, 30, 80, 3), "sub_att": (0, 1, 4, 0),
    "career_td_acc": (50, 0, 35.71, 0), "ko_tko_wins": (1, 0, 0, 0), "sub_wins": (0, 0, 1, 0),
    "ko_loss_rate": (0, 100, 0, 0), "never_submitted": (0, 1, 1, 1), "five_round_fights": (1, 0, 1, 0),
    "five_round_wins": (1, 0, 1, 0), "five_round_win_rate": (100, 0, 100, 0),
    "five_round_decision_rate": (100, 0, 0, 0), "ground_finish_rate": (100, 0, 0, 0),
    "ground_landed_per_tko": (8, 0, 0, 0), "sig_str_landed_per_sec": (0.115, 0.0833, 0.075, 0),
    "splm_std": (2.94, 2.5, 2, 0), "kd_received_avg": (0, 15, 0, 0),
    "td_attempts_received_avg": (22.5, 22.5, 3.75, 0), "sub_att_received_avg": (7.5, 0, 0, 0),
    "sub_def": (60, 0, 0, 0),
}


@pytest.fixture()
def tables(spark):
    stats = spark.createDataFrame(FIGHTS, schemas.BOUT_STATS)
    results = spark.createDataFrame(RESULTS, schemas.BOUT_RESULTS)
    return stats, results


def metrics_by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_worked_example(tables):
    got = metrics_by_id(M.career_metrics(*tables))
    for col, values in EXPECTED.items():
        for fid, want in zip("ABCD", values):
            assert got[fid][col] == pytest.approx(want, abs=1e-9), (col, fid)


def test_long_form_has_two_rows_per_fight(tables):
    rows = M.fighter_bout_rows(*tables).collect()
    assert len(rows) == 8
    f4 = {r["corner"]: r for r in rows if r["fight_id"] == "f4"}
    assert not f4["r"]["won"] and not f4["b"]["won"] and f4["r"]["pace"] == 0.0


def swap(df):
    cols = []
    for c in df.columns:
        if c.startswith("r_"):
            cols.append(F.col("b_" + c[2:]).alias(c))
        elif c.startswith("b_"):
            cols.append(F.col("r_" + c[2:]).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(cols)


def test_swapping_corners_and_repeating_rows_change_nothing(tables):
    stats, results = tables
    base = metrics_by_id(M.career_metrics(stats, results))
    swapped = metrics_by_id(M.career_metrics(swap(stats), results))
    repeated = metrics_by_id(M.career_metrics(stats.unionByName(stats).repartition(3), results.unionByName(results)))
    assert base == swapped == repeated


def test_missing_method_or_time_is_left_out(spark, tables):
    stats, results = tables
    bad = spark.createDataFrame([fight("f5", "A", "B", None, None, method=None),
                                 fight("f6", "A", "B", None, None, seconds=None)], schemas.BOUT_STATS)
    got = metrics_by_id(M.career_counts(stats.unionByName(bad), results))
    assert got["A"]["total_fights"] == 3


def test_report_zero_fills_profiles_without_fights(spark, tables):
    from rows import profile

    profiles = spark.createDataFrame([profile("A", wins=5), profile("Z", td_def=90)], schemas.FIGHTER_PROFILES)
    rep = {r["id"]: r for r in fighter_report(*tables, profiles).collect()}
    assert set(rep) == {"A", "Z"}
    assert rep["Z"]["total_fights"] == 0 and rep["Z"]["never_submitted"] == 0
    assert rep["Z"]["badges"] == "Greasy"
    assert rep["Z"]["nick_name"] == ""
