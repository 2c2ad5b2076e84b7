import os

from cornerman import schemas
from cornerman.operators import history as H
from cornerman.plans import stats
from cornerman.sources.tables import history_inventory, read_csv, write_csv, all_strings

from rows import result


def test_latest_keeps_whole_newest_row(spark):
    rows = [result("f1", "A", seq=1), result("f1", None, seq=5), result("f2", "B", seq=2)]
    got = {r.fight_id: r for r in H.latest_results(spark.createDataFrame(rows, schemas.BOUT_RESULTS)).collect()}
    assert got["f1"].winner_id is None and got["f2"].winner_id == "B"


def test_upsert_prefers_batch_rows(spark):
    stored = spark.createDataFrame([result("f1", "A", seq=9)], schemas.BOUT_RESULTS)
    new = spark.createDataFrame([result("f1", None, seq=1), result("f1", "C", seq=2)], schemas.BOUT_RESULTS)
    got = H.upsert_latest(stored, new, "fight_id").collect()
    assert len(got) == 1 and got[0].winner_id == "C"


def test_duplicate_keys_versions(spark):
    rows = [result("f1", "A", seq=1), result("f1", "A", seq=2), result("f2", "A", seq=3), result("f2", "B", seq=4),
            result("f3", "A", seq=5)]
    df = spark.createDataFrame(rows, schemas.BOUT_RESULTS)
    got = {r.key_value: (r.rows, r.versions) for r in H.duplicate_keys(df, "bout_results", "fight_id").collect()}
    assert got == {"f1": (2, 1), "f2": (2, 2)}


def test_csv_round_trip_keeps_ids_and_text(spark, tmp_dir):
    # Made-up rows with awkward text: commas, quotes, newlines, non-ASCII, id-like numbers.
    rows = [("0123456789012345", "1234567890e12345", " Sep 06, 2025 \n", 'Rio, "Brazil"\nSouth', "Zoë O’Neil", "", 1)]
    df = spark.createDataFrame(rows, schemas.BOUT_RESULTS).drop("seq")
    write_csv(df, f"{tmp_dir}/r.csv")
    back = read_csv(spark, f"{tmp_dir}/r.csv", all_strings(df.schema)).collect()
    assert back[0].event_id == "0123456789012345" and back[0].fight_id == "1234567890e12345"
    assert back[0].location == 'Rio, "Brazil"\nSouth' and back[0].winner == "Zoë O’Neil"
    assert back[0].winner_id is None and back[0].date == " Sep 06, 2025 \n"


def test_optional_history(spark, data_dir, tmp_dir):
    src = f"{data_dir}/sf0.001"
    for name in ("landed_pages", "bout_results"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{tmp_dir}/{name}.parquet")
    inv = {r.table_name: r for r in history_inventory(spark, tmp_dir).collect()}
    assert inv["bout_results"].present and inv["bout_results"].row_count > 0
    assert not inv["bout_stats"].present and inv["bout_stats"].row_count == 0
    assert inv["bout_stats"].column_count == len(schemas.BOUT_STATS.fields)
    os.makedirs(f"{tmp_dir}/empty")
    try:
        history_inventory(spark, f"{tmp_dir}/empty").collect()
        raise AssertionError("missing pages must fail")
    except Exception as e:
        assert "landed_pages" in str(e) or "PATH_NOT_FOUND" in str(e)
    assert stats.fighter_report(spark, src).count() > 0
