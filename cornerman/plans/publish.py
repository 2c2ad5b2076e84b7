"""Publishing jobs: build the five document collections, diff them with the store,
write only what changed and report per-collection counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cornerman.operators import documents as D, report as R
from cornerman.plans.common import table
from cornerman.sources import store
from cornerman.sources.tables import read_optional, read_table, table_exists

# Collection name -> the source tables its documents are built from.
SOURCES = {
    "fighters": ["bout_stats", "bout_results", "fighter_profiles"],
    "events": ["bout_results"],
    "fights": ["bout_stats"],
    "upcoming_events": ["card_events"],
    "upcoming_fights": ["card_bouts"],
}


def build_documents(t: dict[str, DataFrame], collections: list[str] | None = None) -> dict[str, DataFrame]:
    """Documents per collection from already loaded source tables."""
    builders = {
        "fighters": lambda: D.fighter_documents(R.fighter_report(t["bout_stats"], t["bout_results"],
                                                                 t["fighter_profiles"])),
        "events": lambda: D.event_documents(t["bout_results"]),
        "fights": lambda: D.fight_documents(t["bout_stats"]),
        "upcoming_events": lambda: D.upcoming_event_documents(t["card_events"]),
        "upcoming_fights": lambda: D.upcoming_fight_documents(t["card_bouts"]),
    }
    return {c: builders[c]() for c in (collections or D.COLLECTIONS)}


def _sources(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], list[str]]:
    names = sorted({n for v in SOURCES.values() for n in v})
    present = {n for n in names if table_exists(spark, root, n)}
    tables = {n: read_optional(spark, root, n) for n in names}
    usable = [c for c, srcs in SOURCES.items() if all(s in present for s in srcs)]
    return tables, usable


def built_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every buildable document as (collection, doc_id, body); collections whose
    source table is missing are skipped."""
    tables, usable = _sources(spark, root)
    docs = build_documents(tables, usable)
    parts = [D.as_bodies(docs[c], c) for c in usable]
    if not parts:
        return spark.createDataFrame([], "collection string, doc_id string, body string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _docs(spark: SparkSession, root: str, collection: str) -> DataFrame:
    tables, _ = _sources(spark, root)
    return build_documents(tables, [collection])[collection]


def fighter_documents(spark: SparkSession, root: str) -> DataFrame:
    return _docs(spark, root, "fighters")


def event_documents(spark: SparkSession, root: str) -> DataFrame:
    return _docs(spark, root, "events")


def fight_documents(spark: SparkSession, root: str) -> DataFrame:
    return _docs(spark, root, "fights")


def upcoming_event_documents(spark: SparkSession, root: str) -> DataFrame:
    return _docs(spark, root, "upcoming_events")


def upcoming_fight_documents(spark: SparkSession, root: str) -> DataFrame:
    return _docs(spark, root, "upcoming_fights")


def upgrade_stored_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.upgrade_stored_documents(read_table(spark, root, "doc_store"))


def document_diff(spark: SparkSession, root: str) -> DataFrame:
    diff = D.document_diff(built_bodies(spark, root), read_table(spark, root, "doc_store"))
    return diff.select("collection", "doc_id", "status")


def orphan_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.orphan_documents(built_bodies(spark, root), read_table(spark, root, "doc_store"))


def publish(spark: SparkSession, built: DataFrame, doc_store: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Diff, and write the new and updated documents under `out`, with the digests they were compared by.

    Returns (summary, synced store). The synced store is a view: every stored document,
    with the written changes in place of their older versions.
    """
    def staged(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}.parquet")

    changed = staged(D.document_diff(built, doc_store, stage=lambda digests: staged(digests, "stored_digests")), "changes")
    return D.sync_summary(changed), D.sync_documents(changed, doc_store)


def sync_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or store.run_dir(spark, "sync_documents")
    _, synced = publish(spark, built_bodies(spark, root), read_table(spark, root, "doc_store"), out)
    return synced


def publish_collections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or store.run_dir(spark, "publish_collections")
    summary, _ = publish(spark, built_bodies(spark, root), read_optional(spark, root, "doc_store"), out)
    return summary


def unknown_badges(spark: SparkSession, root: str) -> DataFrame:
    return D.unknown_badges(read_table(spark, root, "doc_store"))


def restore_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the result history from published event documents, write it and read it back."""
    restored = D.restored_results(read_table(spark, root, "doc_store"))
    path = f"{out or store.run_dir(spark, 'restore_results')}/restored_results.parquet"
    restored.write.mode("overwrite").parquet(path)
    return spark.read.schema(restored.schema).parquet(path)
