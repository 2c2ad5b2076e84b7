"""The scheduled weekly run: ingest new pages, rebuild the report, publish changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cornerman.operators import ingest as I, pages as P
from cornerman.plans import publish
from cornerman.sources import store
from cornerman.sources.tables import read_optional, read_table, stage_in


def weekly_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One run over a folder of stored tables and landed pages.

    Pages are parsed once and kept in the run folder; completed and scheduled
    history are merged; the five collections are rebuilt from the merged tables
    and only new or changed documents are written. Returns per-collection counts.
    """
    out = out or store.run_dir(spark, "weekly_refresh")
    hist = {n: read_optional(spark, root, n) for n in
            ("bout_results", "bout_stats", "fighter_profiles", "card_events", "card_bouts")}
    landed = P.Landed(read_table(spark, root, "landed_pages")).materialize(f"{out}/parsed")
    stage = stage_in(f"{out}/added")
    done = I.ingest_completed(landed, hist["bout_results"], hist["bout_stats"], hist["fighter_profiles"], stage=stage)
    cards = I.ingest_upcoming(landed, hist["card_events"], hist["card_bouts"], stage=stage)
    merged = {"bout_results": done.results, "bout_stats": done.stats, "fighter_profiles": done.profiles,
              "card_events": cards.card_events, "card_bouts": cards.card_bouts}
    tables = {}
    for name, df in merged.items():
        df.write.mode("overwrite").parquet(f"{out}/history/{name}.parquet")
        tables[name] = spark.read.parquet(f"{out}/history/{name}.parquet")
    done.rejects.write.mode("overwrite").parquet(f"{out}/rejected_pages.parquet")
    docs = publish.build_documents(tables)
    built = None
    for c, d in docs.items():
        part = publish.D.as_bodies(d, c)
        built = part if built is None else built.unionByName(part)
    summary, _ = publish.publish(spark, built, read_optional(spark, root, "doc_store"), f"{out}/publish")
    return summary
