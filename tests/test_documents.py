import json

from pyspark.sql import functions as F

from cornerman import schemas
from cornerman.operators import documents as D
from cornerman.operators.badges import badge_distribution
from cornerman.plans import publish

from rows import result

STORE_SCHEMA = "doc_id string, collection string, body string"


def test_upgrade_old_shapes(spark):
    store = spark.createDataFrame([
        ("a", "fighters", json.dumps({"id": "a", "badges": "Greasy,Iron Chin"})),
        ("b", "fighters", json.dumps({"id": "b", "badges": ""})),
        ("e", "events", json.dumps({"event_id": "e", "fight_id": "f1", "winner": "W", "winner_id": "", "badges": []})),
    ], STORE_SCHEMA)
    got = {r.doc_id: json.loads(r.body) for r in D.upgrade_stored_documents(store).collect()}
    assert got["a"]["badges"] == ["Greasy", "Iron Chin"]
    assert got["b"]["badges"] == []
    assert got["e"]["fight_id"] == ["f1"] and got["e"]["winner"] == ["W"] and got["e"]["winner_id"] == []


def test_diff_by_value(spark):
    built = spark.createDataFrame([
        ("fighters", "a", json.dumps({"id": "a", "wins": 300.0, "badges": ["a", "b"], "nick": None})),
        ("fighters", "b", json.dumps({"id": "b", "badges": ["b", "a"]})),
        ("fighters", "c", json.dumps({"id": "c", "badges": []})),
        ("fighters", "d", json.dumps({"id": "d", "x": 1})),
    ], "collection string, doc_id string, body string")
    store = spark.createDataFrame([
        ("a", "fighters", json.dumps({"nick": None, "badges": "a,b", "wins": 300, "id": "a"})),
        ("b", "fighters", json.dumps({"id": "b", "badges": "a,b"})),
        ("d", "fighters", json.dumps({"id": "d", "x": 1, "y": 2})),
        ("z", "fighters", json.dumps({"id": "z"})),
    ], STORE_SCHEMA)
    diff = D.document_diff(built, store)
    status = {r.doc_id: r.status for r in diff.collect()}
    assert status == {"a": "unchanged", "b": "updated", "c": "new", "d": "updated"}
    synced = D.sync_documents(diff, store)
    rows = {r.doc_id: r.body for r in synced.collect()}
    assert set(rows) == {"a", "b", "c", "d", "z"}
    assert json.loads(rows["b"])["badges"] == ["b", "a"]
    # A second sync against the synced store changes nothing.
    again = D.document_diff(built, synced.select("doc_id", "collection", "body"))
    assert {r.status for r in again.collect()} == {"unchanged"}


def test_event_documents_align_lists(spark):
    rows = [result("f1", "A", seq=1), result("f2", None, seq=2), result("f3", "C", seq=3)]
    rows = [r[:2] + (None if i == 0 else r[2],) + r[3:] for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, schemas.BOUT_RESULTS)
    doc = D.event_documents(df).first()
    assert doc.fight_id == ["f1", "f2", "f3"] and doc.winner_id == ["A", None, "C"]
    assert doc.date == "January 01, 2020" and doc.badges == []


def test_distribution_and_unknown_tokens(spark):
    badges = spark.createDataFrame([("1", "Greasy, Iron Chin"), ("2", "Greasy,Other"), ("3", None)],
                                   "id string, badges string")
    dist = {r.Badge: (r.position, r.Count, r.Percentage) for r in badge_distribution(badges).collect()}
    assert dist["Greasy"] == (7, 2, 66.67) and dist["Iron Chin"] == (9, 1, 33.33)
    assert sum(c for _, c, _ in dist.values()) == 3 and len(dist) == 12
    empty = badge_distribution(spark.createDataFrame([], "id string, badges string")).collect()
    assert len(empty) == 12 and all(r.Percentage == 0 for r in empty)
    store = spark.createDataFrame([("1", "fighters", json.dumps({"badges": [" Greasy", "Other"]})),
                                   ("2", "fighters", json.dumps({"badges": "Night Shift, ,Iron Chin"})),
                                   ("3", "events", json.dumps({"badges": "Nope"}))], STORE_SCHEMA)
    got = sorted((r.doc_id, r.badge) for r in D.unknown_badges(store).collect())
    assert got == [("1", "Other"), ("2", "Night Shift")]


def test_upcoming_event_documents_take_newest_non_null_field(spark):
    rows = spark.createDataFrame(
        [("e1", "Card A", "May 01, 2027", "Hall", 1), ("e1", "Card B", None, None, 3),
         ("e1", "Card C", "May 08, 2027", None, 2), ("e2", None, None, None, 5), (None, "Lost", "x", "y", 9)],
        "event_id string, event_name string, date string, location string, seq long")
    got = {r.doc_id: (r.event_name, r.date, r.location, r.badges)
           for r in D.upcoming_event_documents(rows).collect()}
    assert got == {"e1": ("Card B", "May 08, 2027", "Hall", []), "e2": (None, None, None, [])}


def test_numbers_compare_by_value(spark):
    spellings = [("0.0005", "5.0E-4"), ("10000000", "1.0E7"), ("300", "300.0"), ("0.5", "0.25")]
    built = spark.createDataFrame([("fighters", str(i), '{"x": %s}' % a) for i, (a, _) in enumerate(spellings)],
                                  "collection string, doc_id string, body string")
    store = spark.createDataFrame([(str(i), "fighters", '{"x":%s}' % b) for i, (_, b) in enumerate(spellings)], STORE_SCHEMA)
    status = {r.doc_id: r.status for r in D.document_diff(built, store).collect()}
    assert status == {"0": "unchanged", "1": "unchanged", "2": "unchanged", "3": "updated"}


def test_second_publish_writes_nothing(spark, tmp_dir):
    built = spark.createDataFrame([("fighters", "a", '{"x": 1}'), ("events", "b", '{"y": "z"}')],
                                  "collection string, doc_id string, body string")
    store = spark.createDataFrame([("c", "fights", '{"w": 2}')], STORE_SCHEMA)
    first, synced = publish.publish(spark, built, store, f"{tmp_dir}/1")
    assert sum(r.new_docs for r in first.collect()) == 2
    second, again = publish.publish(spark, built, synced, f"{tmp_dir}/2")
    assert sum(r.new_docs + r.updated_docs for r in second.collect()) == 0
    assert spark.read.schema(built.schema).parquet(f"{tmp_dir}/2/changes.parquet").count() == 0
    assert {r.doc_id for r in again.collect()} == {"a", "b", "c"}


def test_diff_shuffles_digests_of_stored_documents(spark):
    """Stored texts are compared by a digest taken before the shuffle, on both sides."""
    built = spark.createDataFrame([("fighters", "a", "{}")], "collection string, doc_id string, body string")
    store = spark.createDataFrame([("a", "fighters", "{}")], STORE_SCHEMA)
    diff = D.document_diff(built, store)
    assert [r.status for r in diff.collect()] == ["unchanged"]
    joined = diff._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    assert "sha2(" not in joined[0] and joined[1].count("sha2(") == 2


def test_only_documents_that_may_need_it_are_upgraded(spark):
    """Upgrading costs more than comparing, so stored documents in the current shape skip it."""
    store = spark.createDataFrame([
        ("a", "fighters", '{"badges": ["x"]}'), ("b", "fighters", '{"badges" : "x,y"}'), ("c", "fighters", r'{"b\u0061dges": "x"}'),
        ("d", "events", '{"fight_id":"f", "badges": []}'), ("e", "fights", '{"fight_id":"f", "badges": []}'),
    ], STORE_SCHEMA)
    assert {r.doc_id for r in store.filter(D.may_be_older_shape()).collect()} == {"b", "c", "d"}
    built = spark.createDataFrame([("fighters", "a", '{"badges":["x"]}'), ("fighters", "b", '{"badges":["x","y"]}'),
                                   ("fighters", "c", '{"badges":["x"]}'), ("events", "d", '{"badges":[],"fight_id":["f"]}'),
                                   ("fights", "e", '{"badges":[],"fight_id":"f"}')], "collection string, doc_id string, body string")
    assert {r.status for r in D.document_diff(built, store).collect()} == {"unchanged"}


def _moved_columns(plan) -> list[set[str]]:
    """The columns of every shuffle in a physical plan."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return _moved_columns(plan.initialPlan())
    inner = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [{plan.output().apply(i).name() for i in range(plan.output().size())}] if plan.getClass().getSimpleName() == "ShuffleExchangeExec" else []
    return own + [columns for child in inner for columns in _moved_columns(child)]


def _staged_in(folder: str):
    def stage(rows):
        rows.write.parquet(f"{folder}/digests")
        return rows.sparkSession.read.parquet(f"{folder}/digests")

    return stage


def test_built_bodies_stay_where_they_are_compared(spark, tmp_dir):
    """A fight's document is built where its rows met; only the digests of the store come to it."""
    fights = spark.createDataFrame([("f1", 1.0, 1), ("f1", 2.0, 2), ("f2", None, 1)], "fight_id string, r_kd double, seq long")
    docs = D.upcoming_fight_documents(fights)
    built = D.as_bodies(docs, "fights").unionByName(D.as_bodies(docs, "upcoming_fights"))
    store = spark.createDataFrame([("f1", "fights", '{"fight_id":"f1","r_kd":2,"badges":[]}'), ("f2", "upcoming_fights", "{}")], STORE_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        diff = D.document_diff(built, store, _staged_in(tmp_dir))
        moved = _moved_columns(diff._jdf.queryExecution().executedPlan())
        assert any("_stored" in columns for columns in moved) and not any("body" in columns for columns in moved)
        assert sorted((r.collection, r.doc_id, r.status) for r in diff.collect()) == [
            ("fights", "f2", "new"), ("upcoming_fights", "f1", "new"), ("upcoming_fights", "f2", "updated")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_staged_digests_label_odd_rows_alike(spark, tmp_dir):
    """Unlisted and missing collections, missing ids, repeated rows and missing bodies: changes get the same labels either way."""
    rows = [("fighters", "a", '{"x": 1}'), ("fighters", "a", '{"x": 1}'), ("fighters", None, '{"x": 1}'), ("events", "a", '{"x": 2}'),
            ("posters", "a", '{"x": 1}'), (None, "a", '{"x": 1}'), ("fights", "b", None)]
    built = spark.createDataFrame(rows, "collection string, doc_id string, body string")
    store = spark.createDataFrame([("a", "fighters", '{"x": 1.0}'), ("a", "fighters", '{"x": 3}'), ("a", "events", '{"x": 1}'),
                                   ("a", "posters", '{"x": 1}'), ("b", "fights", '{"x": 1}'), (None, "fighters", "{}")], STORE_SCHEMA)

    plain = [str(r) for r in D.document_diff(built, store).collect() if r.status != "unchanged"]
    staged = D.document_diff(built, store, _staged_in(tmp_dir))
    assert len(plain) == 6 and sorted(plain) == sorted(str(r) for r in staged.collect())
    # Each of the six joins digests its rows once.
    assert staged._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 6
