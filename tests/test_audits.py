"""Audits and small operators over stored history, with expected rows written by hand."""

import datetime
import json

import pytest

from cornerman import schemas
from cornerman.operators import documents as D, history, metrics

from rows import fight, full_row, profile, result

STATS = (0, 1, 1, 0, 0, 0, 3, 0, 0, 0)


@pytest.fixture()
def bout_stats(spark):
    """f1 is stored twice with different takedowns; f3 has no blue corner, f4 no method."""
    return spark.createDataFrame([
        fight("f1", "A", "B", STATS, STATS, seq=1, r_td_atmpted=50.0),
        fight("f1", "A", "B", STATS, STATS, seq=2, r_td_atmpted=11.0, b_td_atmpted=10.0),
        fight("f2", "B", "C", STATS, STATS, seq=3, r_td_atmpted=float("nan"), date="Mar 05, 2021"),
        fight("f3", "D", None, STATS, None, seq=4, b_td_atmpted=12.0, date="soon"),
        fight("f4", "A", "A", None, None, seq=5, method=None, date=None),
    ], schemas.BOUT_STATS)


@pytest.fixture()
def bout_results(spark):
    return spark.createDataFrame([
        result("f1", "A", seq=1, date="June 01, 2020"), result("f1", "A", seq=7, date="Jun 02, 2020"),
        result("f2", "B", seq=2, date="unknown"), result("f9", "Z", seq=3, date=" July 04, 2022\n"),
    ], schemas.BOUT_RESULTS)


def test_participants(bout_stats):
    assert sorted(r.id for r in history.participant_ids(bout_stats).collect()) == ["A", "B", "C", "D"]


def test_suspicious_takedowns_look_at_current_rows(bout_stats):
    got = {(r.fight_id, r.corner, r.id, r.attempts) for r in metrics.suspicious_takedowns(bout_stats).collect()}
    assert got == {("f1", "r", "A", 11.0), ("f3", "b", None, 12.0)}
    assert metrics.suspicious_takedowns(bout_stats, 11).count() == 1


def test_dates_come_from_the_newest_result_then_the_fight(bout_stats, bout_results):
    got = {r.fight_id: r.date for r in history.fight_dates_attached(bout_stats, bout_results).collect()}
    assert got == {"f1": "2020/06/02", "f2": "2021/03/05", "f3": None, "f4": None}


def test_missing_counterparts(spark, bout_stats, bout_results):
    assert {r.fight_id for r in history.fights_without_results(bout_stats, bout_results).collect()} == {"f3", "f4"}
    assert [r.fight_id for r in history.results_without_stats(bout_results, bout_stats).collect()] == ["f9"]
    profiles = spark.createDataFrame([profile("B"), profile("D")], schemas.FIGHTER_PROFILES)
    got = {r.id: r.fights for r in history.fighters_without_profile(bout_stats, profiles).collect()}
    assert got == {"A": 2, "C": 1}


def test_metric_input_rejects_name_the_first_missing_field(bout_stats):
    got = {r.fight_id: r.reason for r in history.metric_input_rejects(bout_stats).collect()}
    assert got == {"f3": "missing_fighter", "f4": "missing_method"}


def test_state_of_each_table(spark, bout_stats, bout_results):
    empty = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.HISTORY}
    got = {r.table_name: tuple(r)[1:] for r in history.ingest_state(
        empty | {"bout_stats": bout_stats, "bout_results": bout_results}).collect()}
    assert got["bout_results"] == (3, 4, datetime.date(2022, 7, 4))
    assert got["bout_stats"] == (4, 5, datetime.date(2021, 3, 5))
    assert got["card_events"] == (0, 0, datetime.date(1900, 1, 1)) and got["fighter_profiles"] == (0, 0, None)


def test_first_row_of_a_repeated_key(spark):
    rows = spark.createDataFrame([("f", 2, 0, "c"), ("f", 1, 3, "b"), ("f", 1, 1, "a"), ("g", 5, 5, "d")],
                                 "fight_id string, page_id long, pos int, v string")
    got = {r.fight_id: r.v for r in history.earliest_by_key(rows, "fight_id", ["page_id", "pos"]).collect()}
    assert got == {"f": "a", "g": "d"}


def test_badge_strings_become_lists(spark):
    rows = spark.createDataFrame([("a", "Greasy,Iron Chin", 1.0), ("b", "", float("nan")), ("c", None, None)],
                                 "id string, badges string, splm double")
    got = {r.doc_id: (r.badges, r.splm) for r in D.fighter_documents(rows).collect()}
    assert got == {"a": (["Greasy", "Iron Chin"], 1.0), "b": ([], None), "c": ([], None)}


def test_fight_documents_hold_the_current_row(bout_stats):
    got = {r.doc_id: r for r in D.fight_documents(bout_stats).collect()}
    assert set(got) == {"f1", "f2", "f3", "f4"}
    assert got["f1"].r_td_atmpted == 11.0 and got["f2"].r_td_atmpted is None and got["f1"].badges == []


def test_summary_and_orphans(spark):
    schema = "collection string, doc_id string, body string"
    built = spark.createDataFrame([("fighters", "a", '{"x":1}'), ("fighters", "b", '{"x":2}'), ("events", "a", '{"x":1}'),
                                   ("fights", "f", '{"x":1}')], schema)
    store = spark.createDataFrame([("fighters", "b", '{"x":1}'), ("fights", "f", '{"x":1}'), ("events", "b", "{}")], schema)
    got = {r.collection: (r.new_docs, r.updated_docs) for r in D.sync_summary(D.document_diff(built, store)).collect()}
    assert got == {"fighters": (1, 1), "events": (1, 0), "fights": (0, 0), "upcoming_events": (0, 0), "upcoming_fights": (0, 0)}
    assert [tuple(r) for r in D.orphan_documents(built, store).collect()] == [("events", "b")]


def test_bodies_write_nulls_out(spark):
    docs = spark.createDataFrame([("a", "a", None)], "doc_id string, id string, nick_name string")
    row = D.as_bodies(docs, "fighters").first()
    assert (row.collection, row.doc_id, json.loads(row.body)) == ("fighters", "a", {"id": "a", "nick_name": None})


def test_rows_without_values_are_complete():
    assert len(full_row(schemas.BOUT_STATS)) == len(schemas.BOUT_STATS.fields)
