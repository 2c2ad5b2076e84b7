"""Strengths, base rates, standings and pre-fight metrics, on small made-up fights."""

import random

import pytest

from cornerman import schemas
from cornerman.operators import careers as C, metrics as M, outcomes as O

from rows import fight, result


def solved(won):
    """Strengths by plain rounds over all fights, until nothing moves."""
    strength = {f: 1.0 for pair in won for f in pair}
    for _ in range(5000):
        chances = {f: 2 / (s + 1) for f, s in strength.items()}
        for a, b in won:
            chances[a] += 1 / (strength[a] + strength[b])
            chances[b] += 1 / (strength[a] + strength[b])
        strength = {f: (1 + sum(a == f for a, _ in won)) / chances[f] for f in strength}
    return strength


def tables(spark, won, more=()):
    """Fights given as (winner, loser), corners dealt at random."""
    rng = random.Random(1)
    fights = [fight(f"f{n}", *rng.sample(pair, 2), None, None, seq=n) for n, pair in enumerate(won)]
    return (spark.createDataFrame([*fights, *more], schemas.BOUT_STATS),
            spark.createDataFrame([result(f"f{n}", a) for n, (a, _) in enumerate(won)], schemas.BOUT_RESULTS))


def test_outcomes_with_totals(spark):
    def row(n, method, division, date, last):
        return fight(f"f{n}", "a", "b", None, None, method=method, division=division, date=date, finish_round=last, seq=n)
    fights = [row(1, "KO/TKO", "x", "May 01, 2020", 1), row(2, "Decision - Split", "x", "May 01, 2020", 3), row(3, "DQ", None, None, None),
              row(4, None, "x", "May 01, 2020", 1), row(1, "KO/TKO", "x", "May 01, 2020", 1)]
    cube = O.outcome_cube(spark.createDataFrame(fights, schemas.BOUT_STATS), spark.createDataFrame([], schemas.BOUT_RESULTS))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert found["x", 2020, "ko", False, False, False] == (1, 0.5, 1.0)
    assert found["x", 2020, None, False, False, True] == (2, 1.0, 2.0)
    assert found[None, None, "other", False, False, False] == (1, 1.0, None)
    assert found[None, None, "other", True, True, False] == (1, pytest.approx(1 / 3), None)
    assert found[None, None, None, True, True, True] == (3, 1.0, 2.0)


def history(spark):
    """Forty made-up fights of five fighters on twelve days, some undated, some without statistics."""
    rng = random.Random(5)
    fights, results = [], []
    for n in range(40):
        red, blue = rng.sample("ABCDE", 2)
        date = None if n % 13 == 5 else f"{rng.choice(['January', 'Feb', 'March'])} 0{rng.randint(1, 4)}, 2020"
        corners = [[rng.randrange(20) for _ in range(10)] if rng.random() < 0.9 else None for _ in range(2)]
        method = rng.choice(["KO/TKO", "Submission", "Decision - Unanimous"])
        fights.append(fight(f"f{n}", red, blue, *corners, method=method, rounds=rng.choice([3, 5]), seconds=rng.choice([60, 240, 299]),
                            seq=n, date=date, division=rng.choice(["x", "y", None])))
        results.append(result(f"f{n}", rng.choice([red, blue, None]), date=date))
    return fights, results


def test_prefight_metrics_equal_metrics_of_earlier_fights(spark):
    fights, results = history(spark)
    stats, won = spark.createDataFrame(fights, schemas.BOUT_STATS), spark.createDataFrame(results, schemas.BOUT_RESULTS)
    rows = C.prefight_metrics(stats, won).collect()
    assert len(rows) == 80
    names = schemas.names(schemas.DEFENSE_METRICS + schemas.OFFENSE_METRICS)
    day_of = {r.fight_id: r.date for r in rows}
    for day in {None, *day_of.values()}:
        earlier = [f for f, d in day_of.items() if d and day and d < day]
        then = {r.id: r for r in M.career_metrics(stats.where(stats.fight_id.isin(earlier)), won).collect()}
        for r in rows:
            if r.date == day:
                expected = [None if day is None else then[r.id][m] if r.id in then else 0 for m in names]
                assert [r[m] for m in names] == pytest.approx(expected)


def test_standings(spark):
    fights, results = history(spark)
    stats, won = spark.createDataFrame(fights, schemas.BOUT_STATS), spark.createDataFrame(results, schemas.BOUT_RESULTS)
    rows = C.division_standings(stats, won).collect()
    assert len(rows) == 16 * 5
    for r in rows:
        others = [o.value for o in rows if o.metric == r.metric and o.division == r.division and o.id != r.id]
        assert r.fighters == len(others) + 1
        assert r.percentile == pytest.approx(sum(v < r.value for v in others) / len(others) if others else 0)
