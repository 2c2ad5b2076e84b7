"""Stored results against newer event pages, on small made-up cards."""

import datetime
import os

from pyspark.sql import functions as F

from cornerman import schemas
from cornerman.operators import corrections as K
from cornerman.operators.pages import Landed
from cornerman.plans import crawl

import pages_html as H
from rows import result

A, B = ("000000000000000a", "Ann"), ("000000000000000b", "Bea")
EVENT, UNSTORED, NEXT = "eeeeeeeeeeeeeee1", "eeeeeeeeeeeeeee2", "eeeeeeeeeeeeeee3"


def fid(n):
    return f"f{n:015d}"


def landed_pages(spark):
    def card(*rows):
        return H.event("Card", "May 01, 2020", "Town", [(fid(n), flag, first, B if first == A else A) for n, flag, first in rows])
    newest = card((1, "win", A), (2, "win", B), (3, "nc", A), (4, "win", A), (5, "draw", A), (6, "win", B))
    upcoming = H.listing([(f"{H.HOST}/event-details/{NEXT}", "Next")])
    pages = [(1, f"/event-details/{EVENT}", card((1, "win", B), (2, "win", A))), (2, f"/event-details/{EVENT}", newest),
             (3, f"/event-details/{EVENT}", newest[:200]), (4, f"/event-details/{UNSTORED}", card((8, "win", A))),
             (5, "/statistics/events/upcoming?page=1", upcoming), (6, f"/event-details/{NEXT}", card((9, "win", A)))]
    return spark.createDataFrame([(n, H.HOST + url, datetime.datetime(2026, 1, 1), 200, html) for n, url, html in pages], schemas.LANDED_PAGES)


def test_corrections(spark):
    stored = spark.createDataFrame([
        result(fid(1), A[0], seq=1, event_id=EVENT), result(fid(2), B[0], seq=1, event_id=EVENT), result(fid(2), A[0], seq=2, event_id=EVENT),
        result(fid(3), A[0], seq=3, event_id=EVENT), result(fid(6), None, seq=4, event_id=EVENT), result(fid(7), A[0], seq=5, event_id=EVENT),
        result(fid(10), A[0], seq=6, event_id=NEXT)], schemas.BOUT_RESULTS)
    landed = Landed(landed_pages(spark))
    changes = K.result_corrections(landed, stored)
    assert {tuple(r)[:5] for r in changes.collect()} == {
        (fid(2), EVENT, "winner", A[0], B[0]), (fid(3), EVENT, "annulled", A[0], None),
        (fid(4), EVENT, "missing", None, A[0]), (fid(6), EVENT, "winner", None, B[0])}
    table = K.corrected_results(stored, changes)
    assert {(r.fight_id, r.winner, r.winner_id, r.seq) for r in table.collect()} == {
        (fid(1), A[0], A[0], 1), (fid(2), "Bea", B[0], 2), (fid(4), "Ann", A[0], 7), (fid(6), "Bea", B[0], 4), (fid(7), A[0], A[0], 5),
        (fid(10), A[0], A[0], 6)}
    assert K.result_corrections(landed, table).isEmpty()


def test_corrected_table_is_written(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    changes = crawl.result_corrections(spark, folder, tmp_dir)
    written = spark.read.parquet(f"{tmp_dir}/bout_results.parquet")
    stored = spark.read.parquet(f"{folder}/bout_results.parquet").select("fight_id").distinct().count()
    counts = {r.change: r.n for r in changes.groupBy("change").agg(F.count("*").alias("n")).collect()}
    assert written.count() == stored + counts.get("missing", 0) - counts.get("annulled", 0)
    assert K.result_corrections(Landed(spark.read.parquet(f"{folder}/landed_pages.parquet")), written).isEmpty()
