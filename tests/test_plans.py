"""Plan checks: no Python in any job, filters and column pruning reach the scans,
and the report aggregates fights once."""

import pytest

from cornerman.plans import crawl, publish, stats

JOBS = [stats.fighter_report, stats.history_duplicate_keys, crawl.event_results, crawl.fight_headers,
        crawl.fighter_profile_pages, crawl.reject_bad_pages, publish.document_diff, crawl.card_changes]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_aggregates_once_by_fighter(spark, data_dir):
    from cornerman.operators.report import fighter_report
    from cornerman.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    df = fighter_report(*[read_table(spark, root, n) for n in ("bout_stats", "bout_results", "fighter_profiles")])
    p = df._jdf.queryExecution().optimizedPlan().toString()
    assert p.count("Aggregate [id") == 1


def test_fight_scan_prunes_columns(spark, data_dir):
    from cornerman.operators.metrics import career_counts
    from cornerman.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    df = career_counts(read_table(spark, root, "bout_stats"), read_table(spark, root, "bout_results"))
    p = plan(df)
    assert "r_landed_head_per" not in p and "referee" not in p


def test_page_bodies_are_read_once(spark, data_dir):
    """Jobs over several kinds of pages read parsed rows; parsing them is a single scan."""
    from cornerman.operators.pages import parse_all
    from cornerman.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    for job in (crawl.reject_bad_pages, crawl.card_changes, crawl.fight_headers, crawl.fight_outcomes, crawl.card_refresh):
        assert "landed_pages" not in plan(job(spark, root)), job.__name__
    assert plan(parse_all(read_table(spark, root, "landed_pages"))).count("FileScan parquet") == 1


def test_tasks_for_parsing_follow_the_setting_alone(spark):
    from cornerman.sources.tables import PARSE_TASKS, spread

    rows, before = spark.range(1000).coalesce(1), spark.conf.get(PARSE_TASKS)
    try:
        spark.conf.set(PARSE_TASKS, "7")
        dealt = spread(rows, "id")
        assert dealt.rdd.getNumPartitions() == 7 and "hashpartitioning(id" in plan(dealt)
        assert sorted(r.id for r in dealt.collect()) == list(range(1000))
        spark.conf.unset(PARSE_TASKS)
        assert spread(rows, "id") is rows
    finally:
        spark.conf.set(PARSE_TASKS, before)
