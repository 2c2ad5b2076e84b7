"""Each badge is awarded just beyond its thresholds and refused at any one of them."""

from cornerman.operators.badges import assign_badges, badge_holders

# Per badge: made-up statistics that just earn it, then changes of which each loses it.
CASES = {
    "KO Creamer": (dict(wins=50, ko_tko_wins=12, kd=19, strikes_attempted=10000, splm=6.99),
                   [dict(wins=0), dict(ko_tko_wins=11), dict(kd=18), dict(strikes_attempted=0), dict(splm=7)]),
    "Bakers Dozen": (dict(wins=1, splm=4.71, splm_std=34.99, total_fights=5),
                     [dict(wins=0), dict(splm=4.7), dict(splm_std=35), dict(total_fights=4)]),
    "Russian Bear": (dict(wins=1, td_avg=2.31, career_td_acc=38.01, ctrl_avg=180.01, total_fights=5),
                     [dict(wins=0), dict(td_avg=2.3), dict(career_td_acc=38), dict(ctrl_avg=180), dict(total_fights=4)]),
    "Pie-thon": (dict(wins=100, sub_wins=14, sub_att=47, total_fights=100),
                 [dict(wins=0), dict(sub_wins=13), dict(sub_att=46), dict(total_fights=4)]),
    "Doughmaker": (dict(wins=1, ground_finish_rate=55.01, ground_landed_per_tko=15.01, ctrl_avg=150.01, total_fights=5,
                        ko_tko_wins=1),
                   [dict(wins=0), dict(ground_finish_rate=55), dict(ground_landed_per_tko=15), dict(ctrl_avg=150),
                    dict(total_fights=4), dict(ko_tko_wins=0)]),
    "Kickin’ Pot Pie": (dict(wins=9, leg_landed_avg=24.61, body_landed_avg=25.5, ko_tko_wins=3, total_fights=5),
                        [dict(wins=0), dict(leg_landed_avg=24.6), dict(leg_landed_avg=25, body_landed_avg=25),
                         dict(ko_tko_wins=2), dict(total_fights=4)]),
    "Greasy": (dict(td_def=83, td_attempts_received_avg=9.99), [dict(td_def=82), dict(td_attempts_received_avg=10)]),
    "Can’t Touch This": (dict(str_def=60, sapm=3.09, total_fights=5), [dict(str_def=59), dict(sapm=3.1), dict(total_fights=4)]),
    "Iron Chin": (dict(kd_received_avg=0.14, ko_loss_rate=3.99, total_fights=5),
                  [dict(kd_received_avg=0.15), dict(ko_loss_rate=4), dict(total_fights=4)]),
    "Locksmith": (dict(sub_att_received_avg=0.125, never_submitted=1, total_fights=8),
                  [dict(sub_att_received_avg=0.12), dict(sub_att_received_avg=2.26), dict(never_submitted=0),
                   dict(sub_att_received_avg=1, total_fights=7)]),
    "The Dogwalker": (dict(total_fights=5, total_fight_time_sec=801, sig_str_landed_per_sec=0.2301),
                      [dict(total_fights=4), dict(total_fight_time_sec=800), dict(sig_str_landed_per_sec=0.23)]),
    "Champ Rounds": (dict(five_round_fights=1, five_round_win_rate=25.01, five_round_decision_rate=5.01, five_round_wins=1),
                     [dict(five_round_fights=0), dict(five_round_win_rate=25), dict(five_round_decision_rate=5),
                      dict(five_round_wins=0)]),
}
FIELDS = sorted({name for earned, _ in CASES.values() for name in earned})

# Made-up statistics that earn every badge at once.
ALL = dict(wins=100, ko_tko_wins=30, kd=30, strikes_attempted=10000, splm=5, splm_std=10, td_avg=3, career_td_acc=50,
           ctrl_avg=200, sub_wins=20, sub_att=60, total_fights=100, ground_finish_rate=60, ground_landed_per_tko=20,
           leg_landed_avg=30, body_landed_avg=30, td_def=90, td_attempts_received_avg=1, str_def=65, sapm=2,
           kd_received_avg=0, ko_loss_rate=0, sub_att_received_avg=0.1, never_submitted=1, total_fight_time_sec=20000,
           sig_str_landed_per_sec=0.3, five_round_fights=4, five_round_win_rate=50, five_round_decision_rate=50,
           five_round_wins=2)


def badges_of(spark, rows):
    stats = spark.createDataFrame([(key, *(float(values.get(f, 0)) for f in FIELDS)) for key, values in rows.items()],
                                  ["id", *FIELDS])
    return {r.id: r.badges for r in assign_badges(stats).collect()}


def test_every_threshold(spark):
    rows, wanted = {}, {}
    for label, (earned, losses) in CASES.items():
        for i, change in enumerate([{}, *losses]):
            rows[f"{label}/{i}"] = earned | change
            wanted[f"{label}/{i}"] = i == 0
    got = badges_of(spark, rows)
    assert {key: key.split("/")[0] in (badges or "").split(",") for key, badges in got.items()} == wanted


def test_two_ways_to_one_badge_and_inclusive_ends(spark):
    got = badges_of(spark, {
        "body": dict(wins=9, leg_landed_avg=24.6, body_landed_avg=25.51, ko_tko_wins=3, total_fights=5, kd_received_avg=1),
        "most": dict(sub_att_received_avg=2.25, never_submitted=1, total_fights=8, kd_received_avg=1)})
    assert got == {"body": "Kickin’ Pot Pie", "most": "Locksmith"}


def test_labels_keep_their_order_and_none_is_null(spark):
    got = badges_of(spark, {"all": ALL, "none": {}})
    assert got == {"all": "KO Creamer,Bakers Dozen,Russian Bear,Pie-thon,Doughmaker,Kickin’ Pot Pie,Greasy,"
                          "Can’t Touch This,Iron Chin,Locksmith,The Dogwalker,Champ Rounds", "none": None}


def test_holders_match_whole_trimmed_labels(spark):
    badges = spark.createDataFrame([("1", "Greasy, Bakers Dozen"), ("2", "Bakers Dozens"), ("3", None), ("4", "Iron Chin")],
                                   "id string, badges string")
    assert [r.id for r in badge_holders(badges).collect()] == ["1"]
    assert [r.id for r in badge_holders(badges, "Iron Chin").collect()] == ["4"]
