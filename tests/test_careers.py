"""Careers over time and shared opponents, on small made-up fights."""

from cornerman import schemas
from cornerman.operators import careers as C, documents as D

from rows import fight, full_row, profile, result


def tables(spark, fights, results):
    return (spark.createDataFrame([fight(f, r, b, None, None, date=date, seq=n, **extra) for n, (f, r, b, date, extra) in enumerate(fights)],
                                  schemas.BOUT_STATS),
            spark.createDataFrame([result(f, winner, date=date) for f, winner, date in results], schemas.BOUT_RESULTS))


FIGHTS = [("f1", "A", "B", "January 01, 2020", {}), ("f2", "C", "A", "Feb 01, 2020", {}),
          # Two fights on one day, one of them lost.
          ("f3", "A", "D", "March 01, 2020", {}), ("f4", "E", "A", "March 01, 2020", {}),
          ("f5", "A", "B", "April 01, 2020", {}), ("f6", "A", "C", "May 01, 2020", {}),
          ("f7", "A", "B", None, {}), ("f8", None, "A", "June 01, 2020", {}), ("f9", "A", "B", "July 01, 2020", {"method": None}),
          ("f1", "B", "A", "January 01, 2020", {})]
RESULTS = [("f1", "A", None), ("f2", "A", "February 01, 2020"), ("f3", "A", None), ("f4", "E", None), ("f5", "A", None), ("f7", "A", None)]


def test_timeline(spark):
    found = {(r.fight_id, r.id): tuple(r)[3:] for r in C.career_timeline(*tables(spark, FIGHTS, RESULTS)).collect()}
    assert {fight: values for (fight, who), values in found.items() if who == "A"} == {
        "f1": ("2020/01/01", 0, 0, 0, None), "f2": ("2020/02/01", 1, 1, 1, 31),
        "f3": ("2020/03/01", 2, 2, 2, 29), "f4": ("2020/03/01", 2, 2, 2, 29),
        "f5": ("2020/04/01", 4, 3, 0, 31), "f6": ("2020/05/01", 5, 4, 1, 30),
        "f7": (None, None, None, None, None), "f8": ("2020/06/01", 6, 4, 0, 31)}
    assert found["f5", "B"] == ("2020/04/01", 1, 0, 0, 91) and ("f8", None) not in found


def test_common_opponents(spark):
    stats, results = tables(spark, FIGHTS + [("g1", "B", "C", "May 02, 2020", {}), ("g2", "E", "B", "May 03, 2020", {})], RESULTS + [("g1", "B", None)])
    card = spark.createDataFrame([full_row(schemas.CARD_BOUTS, fight_id=f, r_id=r, b_id=b, seq=n) for n, (f, r, b) in enumerate(
        [("u1", "A", "B"), ("u2", "B", "A"), ("u3", "A", None), ("u4", "A", "nobody"), ("u5", "B", "B"), ("u1", "A", "B")])], schemas.CARD_BOUTS)
    profiles = spark.createDataFrame([profile("C", name=" Cé "), profile("C", name="old", seq=0)], schemas.FIGHTER_PROFILES)
    found = {(r.fight_id, r.opp_id): tuple(r)[2:] for r in C.common_opponents(card, stats, results, profiles).collect()}
    assert found == {
        ("u1", "C"): ("A", "B", " Cé ", 2, 1, 1, 1), ("u1", "E"): ("A", "B", None, 1, 0, 1, 0),
        ("u2", "C"): ("B", "A", " Cé ", 1, 1, 2, 1), ("u2", "E"): ("B", "A", None, 1, 0, 1, 0),
        ("u5", "A"): ("B", "B", None, 3, 0, 3, 0), ("u5", "C"): ("B", "B", " Cé ", 1, 1, 1, 1), ("u5", "E"): ("B", "B", None, 1, 0, 1, 0)}


def test_results_restored_from_documents(spark):
    bodies = {
        "e1": '{"fight_id": ["f1", "f2", "f1", null], "winner": ["A ", null], "winner_id": null, "date": " Jan 1", "location": "X"}',
        "e2": '{"fight_id": "f3", "winner": "Zoë", "winner_id": "z", "location": null}',
        "e3": '{"fight_id": [], "winner": ["A"]}', "e4": '{"fight_id": null}', "e5": '{"winner": ["A"]}', "e6": '{"fight_id": ""}'}
    store = spark.createDataFrame([(k, "events", v, None) for k, v in bodies.items()] + [("x", "fights", '{"fight_id": ["f9"]}', None)],
                                  schemas.TABLES["doc_store"])
    assert sorted(map(tuple, D.restored_results(store).collect())) == [
        ("e1", 0, "f1", " Jan 1", "X", "A ", None), ("e1", 1, "f2", " Jan 1", "X", None, None),
        ("e1", 2, "f1", " Jan 1", "X", None, None), ("e1", 3, None, " Jan 1", "X", None, None), ("e2", 0, "f3", None, None, "Zoë", "z")]
