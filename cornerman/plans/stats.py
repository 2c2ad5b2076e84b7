"""Jobs over stored fights and profiles: history audits, career metrics, badges, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cornerman import schemas
from cornerman.operators import badges as B, history as H, metrics as M, report as R
from cornerman.plans.common import history, table
from cornerman.sources import store
from cornerman.sources.tables import read_csv, write_csv


def _t(spark, root, *names):
    return [table(spark, root, n) for n in names]


def latest_results(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_results(table(spark, root, "bout_results"))


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_profiles(table(spark, root, "fighter_profiles"))


def latest_card_events(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_card_events(table(spark, root, "card_events"))


def latest_card_bouts(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_card_bouts(table(spark, root, "card_bouts"))


def history_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return H.history_duplicate_keys(history(spark, root))


def ingest_state(spark: SparkSession, root: str) -> DataFrame:
    return H.ingest_state(history(spark, root))


def normalize_result_dates(spark: SparkSession, root: str) -> DataFrame:
    return H.normalize_result_dates(table(spark, root, "bout_results"))


def participant_ids(spark: SparkSession, root: str) -> DataFrame:
    return H.participant_ids(table(spark, root, "bout_stats"))


def fights_without_results(spark: SparkSession, root: str) -> DataFrame:
    return H.fights_without_results(*_t(spark, root, "bout_stats", "bout_results"))


def results_without_stats(spark: SparkSession, root: str) -> DataFrame:
    return H.results_without_stats(*_t(spark, root, "bout_results", "bout_stats"))


def fighters_without_profile(spark: SparkSession, root: str) -> DataFrame:
    return H.fighters_without_profile(*_t(spark, root, "bout_stats", "fighter_profiles"))


def metric_input_rejects(spark: SparkSession, root: str) -> DataFrame:
    return H.metric_input_rejects(table(spark, root, "bout_stats"))


def fight_dates_attached(spark: SparkSession, root: str) -> DataFrame:
    return H.fight_dates_attached(*_t(spark, root, "bout_stats", "bout_results"))


def suspicious_takedowns(spark: SparkSession, root: str, limit: float = 10) -> DataFrame:
    return M.suspicious_takedowns(table(spark, root, "bout_stats"), limit)


def fighter_bout_rows(spark: SparkSession, root: str) -> DataFrame:
    return M.fighter_bout_rows(*_t(spark, root, "bout_stats", "bout_results"))


def career_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.career_counts(*_t(spark, root, "bout_stats", "bout_results"))


def career_rates(spark: SparkSession, root: str) -> DataFrame:
    return M.career_rates(*_t(spark, root, "bout_stats", "bout_results"))


def career_finish_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.career_finish_metrics(*_t(spark, root, "bout_stats", "bout_results"))


def career_defense_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.career_defense_metrics(*_t(spark, root, "bout_stats", "bout_results"))


def fighter_stats_combined(spark: SparkSession, root: str) -> DataFrame:
    return R.stats_combined(*_t(spark, root, "bout_stats", "bout_results", "fighter_profiles"))


def fighter_badges(spark: SparkSession, root: str) -> DataFrame:
    return R.fighter_badges(*_t(spark, root, "bout_stats", "bout_results", "fighter_profiles"))


def badge_holders(spark: SparkSession, root: str, label: str = "Bakers Dozen") -> DataFrame:
    return B.badge_holders(fighter_badges(spark, root), label)


def badge_distribution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Badge counts, written as one headed CSV in catalogue order and read back."""
    dist = B.badge_distribution(fighter_badges(spark, root))
    out = out or store.run_dir(spark, "badge_distribution")
    write_csv(dist.coalesce(1).orderBy("position"), out)
    schema = "position int, Badge string, Count bigint, Percentage double"
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(out)


def fighter_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The comprehensive table, written as fully quoted CSV plus a Parquet copy and
    the badge table; returns the Parquet copy."""
    out = out or store.run_dir(spark, "fighter_report")
    report = R.fighter_report(*_t(spark, root, "bout_stats", "bout_results", "fighter_profiles"))
    report.write.mode("overwrite").parquet(f"{out}/comprehensive_fighter_details.parquet")
    saved = spark.read.parquet(f"{out}/comprehensive_fighter_details.parquet")
    write_csv(saved, f"{out}/comprehensive_fighter_details.csv", quote_all=True)
    badges = saved.select("id", B.F.when(B.F.col("badges") != "", B.F.col("badges")).alias("badges"))
    write_csv(badges, f"{out}/badges.csv", quote_all=True)
    return saved


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.REPORT)


def csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export current results (all strings) and profiles (declared types) as headed
    CSV with minimal quoting and read both back with fixed schemas; returns the results."""
    from cornerman.sources.tables import all_strings

    out = out or store.run_dir(spark, "csv_round_trip")
    results = H.latest_results(table(spark, root, "bout_results"))
    write_csv(results, f"{out}/bout_results.csv")
    profiles = H.latest_profiles(table(spark, root, "fighter_profiles"))
    write_csv(profiles, f"{out}/fighter_profiles.csv")
    return read_csv(spark, f"{out}/bout_results.csv", all_strings(results.schema))


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    from cornerman.schemas import PROFILE_FIELDS, struct

    return read_csv(spark, path, struct(*PROFILE_FIELDS))


def read_optional_history(spark: SparkSession, root: str) -> DataFrame:
    """Which history tables a folder holds, their row counts and declared widths."""
    from cornerman.sources.tables import history_inventory

    return history_inventory(spark, root)
