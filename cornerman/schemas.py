"""Declared schemas of every stored and derived table.

Ids are strings, never numbers. `seq` orders versions of one key: higher is newer.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 36 statistics recorded for each corner of a fight, in stored order.
ATTEMPT_FAMILIES = ["sig_str", "total_str", "td"]
AREA_FAMILIES = ["head", "body", "leg", "dist", "clinch", "ground"]


def corner_fields() -> list[tuple[str, T.DataType]]:
    out: list[tuple[str, T.DataType]] = [("kd", D)]
    for fam in ATTEMPT_FAMILIES:
        out += [(f"{fam}_landed", D), (f"{fam}_atmpted", D), (f"{fam}_acc", D)]
    out += [("sub_att", D), ("ctrl", I)]
    for fam in AREA_FAMILIES:
        out += [(f"{fam}_landed", D), (f"{fam}_atmpted", D), (f"{fam}_acc", D)]
    out += [(f"landed_{fam}_per", D) for fam in AREA_FAMILIES]
    return out


CORNER_FIELDS = corner_fields()
CORNER_NAMES = [n for n, _ in CORNER_FIELDS]

RESULT_FIELDS = [("event_id", S), ("fight_id", S), ("date", S), ("location", S), ("winner", S), ("winner_id", S)]

BOUT_HEAD_FIELDS = [
    ("event_name", S), ("event_id", S), ("fight_id", S), ("r_name", S), ("r_id", S),
    ("b_name", S), ("b_id", S), ("division", S), ("title_fight", I),
]
BOUT_OUTCOME_FIELDS = [
    ("method", S), ("finish_round", I), ("match_time_sec", I), ("total_rounds", I), ("referee", S),
]
BOUT_STAT_FIELDS = (
    BOUT_HEAD_FIELDS + BOUT_OUTCOME_FIELDS
    + [(f"r_{n}", t) for n, t in CORNER_FIELDS]
    + [(f"b_{n}", t) for n, t in CORNER_FIELDS]
)
PROFILE_FIELDS = [
    ("id", S), ("name", S), ("nick_name", S), ("wins", I), ("losses", I), ("draws", I),
    ("height", D), ("weight", D), ("reach", D), ("stance", S), ("dob", S), ("splm", D),
    ("str_acc", I), ("sapm", D), ("str_def", I), ("td_avg", D), ("td_acc", I), ("td_def", I),
    ("sub_avg", D),
]
CARD_EVENT_FIELDS = [("event_id", S), ("event_name", S), ("date", S), ("location", S)]
CARD_BOUT_FIELDS = BOUT_HEAD_FIELDS

SEQ = [("seq", L)]

BOUT_RESULTS = struct(*RESULT_FIELDS, *SEQ)
BOUT_STATS = struct(*BOUT_STAT_FIELDS, ("date", S), *SEQ)
FIGHTER_PROFILES = struct(*PROFILE_FIELDS, *SEQ)
CARD_EVENTS = struct(*CARD_EVENT_FIELDS, *SEQ)
CARD_BOUTS = struct(*CARD_BOUT_FIELDS, *SEQ)
LANDED_PAGES = struct(("page_id", L), ("url", S), ("fetched_at", T.TimestampType()), ("http_status", I), ("html", S))
DOC_STORE = struct(("doc_id", S), ("collection", S), ("body", S), ("synced_at", T.TimestampType()))

# History tables and the key that identifies one stored entity in each.
HISTORY = {
    "bout_results": (BOUT_RESULTS, "fight_id"),
    "bout_stats": (BOUT_STATS, "fight_id"),
    "fighter_profiles": (FIGHTER_PROFILES, "id"),
    "card_events": (CARD_EVENTS, "event_id"),
    "card_bouts": (CARD_BOUTS, "fight_id"),
}

TABLES = {name: schema for name, (schema, _) in HISTORY.items()}
TABLES.update({"landed_pages": LANDED_PAGES, "doc_store": DOC_STORE})

# Career metric columns, with their types, in the order the report lists them.
DEFENSE_METRICS = [("kd_received_avg", D), ("td_attempts_received_avg", D), ("sub_att_received_avg", D), ("sub_def", D)]
OFFENSE_METRICS = [
    ("total_fights", L), ("total_fight_time_sec", L), ("finish_rate", D), ("ctrl_avg", D),
    ("leg_landed_avg", D), ("body_landed_avg", D), ("kd", D), ("strikes_attempted", D), ("sub_att", D),
    ("career_td_acc", D), ("ko_tko_wins", L), ("sub_wins", L), ("ko_loss_rate", D), ("never_submitted", I),
    ("five_round_fights", L), ("five_round_wins", L), ("five_round_win_rate", D),
    ("five_round_decision_rate", D), ("ground_finish_rate", D), ("ground_landed_per_tko", D),
    ("sig_str_landed_per_sec", D), ("splm_std", D),
]
STATS_COMBINED = struct(*PROFILE_FIELDS, *DEFENSE_METRICS, *OFFENSE_METRICS)
REPORT = struct(*PROFILE_FIELDS, *DEFENSE_METRICS, *OFFENSE_METRICS, ("badges", S))


def names(fields) -> list[str]:
    return [n for n, _ in fields]
