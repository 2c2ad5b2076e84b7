"""Builders for small, made-up history rows used by the tests."""

from cornerman import schemas

STAT_KEYS = ["kd", "sig_str_landed", "sig_str_atmpted", "leg_landed", "body_landed", "ground_landed",
             "td_atmpted", "td_landed", "sub_att", "ctrl"]


def full_row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def corner(prefix, stats):
    out = {}
    if stats is None:
        return out
    for k, v in zip(STAT_KEYS, stats):
        out[f"{prefix}_{k}"] = v if (v is None or k == "ctrl") else float(v)
    return out


def fight(fight_id, red, blue, red_stats, blue_stats, method="KO/TKO", rounds=3, seconds=300, seq=1,
          event_id="e000000000000001", **extra):
    values = dict(event_id=event_id, fight_id=fight_id, r_id=red, b_id=blue, r_name=red, b_name=blue,
                  method=method, total_rounds=rounds, match_time_sec=seconds, seq=seq, date="January 01, 2020")
    values.update(corner("r", red_stats))
    values.update(corner("b", blue_stats))
    values.update(extra)
    return full_row(schemas.BOUT_STATS, **values)


def result(fight_id, winner_id, seq=1, event_id="e000000000000001", date="January 01, 2020"):
    return full_row(schemas.BOUT_RESULTS, event_id=event_id, fight_id=fight_id, date=date, location="Somewhere",
                    winner=winner_id, winner_id=winner_id, seq=seq)


def profile(fid, seq=1, **values):
    base = dict(id=fid, name=f"Fighter {fid}", wins=0, losses=0, draws=0, splm=0.0, sapm=0.0, str_def=0,
                td_avg=0.0, td_def=0, seq=seq)
    base.update(values)
    return full_row(schemas.FIGHTER_PROFILES, **base)
