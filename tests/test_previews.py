"""Previews of scheduled bouts, on small made-up fights."""

import pytest

from cornerman import schemas
from cornerman.operators import previews

from rows import fight, full_row, profile, result


def test_previews(spark):
    stats = spark.createDataFrame([fight(f"f{n}", r, b, None, None, seq=n) for n, (r, b) in enumerate([("A", "B"), ("B", "A"), ("A", "C")])], schemas.BOUT_STATS)
    results = spark.createDataFrame([result("f0", "A"), result("f2", "A")], schemas.BOUT_RESULTS)
    profiles = spark.createDataFrame([profile("A", wins=3, losses=1, height=180.0, dob="Feb 29, 2000"), profile("B", dob="--")], schemas.FIGHTER_PROFILES)
    events = spark.createDataFrame([full_row(schemas.CARD_EVENTS, event_id="e", date="February 28, 2027", seq=1)], schemas.CARD_EVENTS)
    bouts = [("u1", "e", "A", "B"), ("u2", "e", "B", "A"), ("u3", "x", "A", None), ("u4", "e", "new", "newer")]
    card = spark.createDataFrame([full_row(schemas.CARD_BOUTS, fight_id=f, event_id=e, r_id=r, b_id=b, seq=1) for f, e, r, b in bouts], schemas.CARD_BOUTS)
    made = previews.card_previews(card, events, profiles, stats, results)
    found = {r.fight_id: r for r in made.collect()}
    # Fighters, fights and meetings are not collected on the driver to be broadcast.
    assert "Broadcast" not in made._jdf.queryExecution().executedPlan().toString()
    assert len(found) == 4
    one, two, three, four = (found[f"u{n}"] for n in range(1, 5))
    assert (one.date, one.r_age, one.r_wins, one.r_losses, one.r_height, one.b_age) == ("2027/02/28", 26, 3, 1, 180.0, None)
    assert (one.meetings, one.r_beat_other, one.b_beat_other) == (2, 1, 0) and one.r_win_chance > 0.5
    assert (two.b_age, two.b_beat_other) == (26, 1) and two.r_win_chance == pytest.approx(1 - one.r_win_chance)
    assert (three.date, three.r_wins, three.meetings, three.r_beat_other, three.r_win_chance) == (None, 3, None, None, None)
    assert (four.r_wins, four.meetings, four.r_win_chance) == (None, 0, 0.5)
