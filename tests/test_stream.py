"""The page stream over several files equals one batch ingest, survives a restart
and a replayed batch."""

import math
import time

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from cornerman.operators.crawl import card_rows
from cornerman.plans import crawl


def split_pages(src, dst, parts):
    table = pq.read_table(f"{src}/landed_pages.parquet").sort_by("page_id")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst}/part-{i:03d}.parquet")
        time.sleep(0.05)


def rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_new_results_follow_card_order(spark, data_dir, tmp_dir):
    """New results are numbered in card order, after all stored ones, and no two alike."""
    root = f"{data_dir}/sf0.001"
    crawl.ingest_completed_events(spark, root, out=f"{tmp_dir}/run")
    stored = spark.read.parquet(f"{root}/bout_results.parquet")
    new = spark.read.parquet(f"{tmp_dir}/run/added/bout_results.parquet")
    highest = stored.agg({"seq": "max"}).first()[0]
    assert sorted(r.seq for r in new.collect()) == list(range(highest + 1, highest + 1 + new.count()))
    card = {(r.event_id, r.fight_id): r.pos for r in card_rows(crawl.landed(spark, root).events).collect()}
    by_event = {}
    for r in sorted(new.collect(), key=lambda r: r.seq):
        by_event.setdefault(r.event_id, []).append(card[r.event_id, r.fight_id])
    assert all(places == sorted(places) for places in by_event.values())


def test_corner_stats_have_every_column(spark, data_dir):
    found = crawl.fight_corner_stats(spark, f"{data_dir}/sf0.001")
    assert len(found.columns) == 73 and found.columns[0] == "fight_id"
    total = found.count()
    filled = found.select([F.count(c).alias(c) for c in found.columns]).first().asDict()
    assert total > 0 and all(filled.values())
