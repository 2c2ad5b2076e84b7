"""Stored history: current versions, duplicate audits, ingest state and gaps.

Every history table may hold repeats and re-written versions of one key; the row
with the highest `seq` is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cornerman import schemas
from cornerman.functions.dates import EPOCH_DEFAULT, normalize_date, parse_date


def latest_by_key(df: DataFrame, keys: list[str] | str, order: str = "seq", keep_order: bool = False) -> DataFrame:
    """Keep the whole highest-`order` row per key, nulls included.

    Planned as a per-key top-1: Spark limits each partition to one row per key
    before the shuffle, so a hot key with many versions stays cheap.
    """
    keys = [keys] if isinstance(keys, str) else keys
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    out = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return out if keep_order else out.drop(order)


def earliest_by_key(df: DataFrame, keys: list[str] | str, order: list[str]) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else keys
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert_latest(stored: DataFrame, new: DataFrame, keys: list[str] | str) -> DataFrame:
    """Append a batch to history and keep one row per key: batch rows win, then higher seq."""
    keys = [keys] if isinstance(keys, str) else keys
    both = stored.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)), allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(F.col("_new").desc(), F.col("seq").desc())
    return both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_new")


def latest_results(bout_results: DataFrame, keep_seq: bool = False) -> DataFrame:
    return latest_by_key(bout_results, "fight_id", keep_order=keep_seq)


def latest_bout_stats(bout_stats: DataFrame, keep_seq: bool = False) -> DataFrame:
    return latest_by_key(bout_stats, "fight_id", keep_order=keep_seq)


def latest_profiles(profiles: DataFrame, keep_seq: bool = False) -> DataFrame:
    return latest_by_key(profiles, "id", keep_order=keep_seq)


def latest_card_events(card_events: DataFrame, keep_seq: bool = False) -> DataFrame:
    return latest_by_key(card_events, "event_id", keep_order=keep_seq)


def latest_card_bouts(card_bouts: DataFrame, keep_seq: bool = False) -> DataFrame:
    return latest_by_key(card_bouts, "fight_id", keep_order=keep_seq)


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys held by two or more rows: `rows` counts them, `versions` the distinct
    rows ignoring seq (null equals null, NaN equals NaN, as in grouping)."""
    value_cols = [c for c in df.columns if c != "seq"]
    per_version = df.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    F.col("rows").cast("bigint"), F.col("versions").cast("bigint")))


def history_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(tables[name], name, key) for name, (_, key) in schemas.HISTORY.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB): per table, group identical rows ignoring seq (nulls and
# NaNs group together), then count rows and versions per key.
HISTORY_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, {key}::VARCHAR AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT * EXCLUDE (seq), count(*) AS n FROM {name} GROUP BY ALL)
GROUP BY {key} HAVING sum(n) >= 2"""
    for name, (_, key) in schemas.HISTORY.items())

# Date column per history table; tables without one report a null latest date.
DATE_COLUMNS = {"bout_results": "date", "bout_stats": "date", "card_events": "date"}


def ingest_state(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct non-null keys, row count, greatest parsable date."""
    parts = []
    for name, (_, key) in schemas.HISTORY.items():
        df = tables[name]
        date_col = DATE_COLUMNS.get(name)
        latest = (F.coalesce(F.max(parse_date(F.col(date_col))), F.to_date(F.lit(EPOCH_DEFAULT)))
                  if date_col else F.lit(None).cast("date"))
        parts.append(df.agg(
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count(F.lit(1)).alias("row_count"),
            latest.alias("latest_date"),
        ).select(F.lit(name).alias("table_name"), F.col("distinct_keys").cast("bigint"),
                 F.col("row_count").cast("bigint"), F.col("latest_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_result_date(bout_results: DataFrame) -> DataFrame:
    """One row: the greatest parsable stored result date, 1900-01-01 when none."""
    return bout_results.agg(
        F.coalesce(F.max(parse_date(F.col("date"))), F.to_date(F.lit(EPOCH_DEFAULT))).alias("latest_date"))


def normalize_result_dates(bout_results: DataFrame) -> DataFrame:
    return bout_results.select("seq", F.col("date").alias("date_text"), normalize_date(F.col("date")).alias("date"))


def participant_ids(bout_stats: DataFrame) -> DataFrame:
    """Distinct non-null fighter ids of either corner."""
    return (bout_stats.select(F.explode(F.array("r_id", "b_id")).alias("id"))
            .filter(F.col("id").isNotNull()).distinct())


def fights_without_results(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    return (latest_bout_stats(bout_stats).select("fight_id", "event_id", "method")
            .join(bout_results.select("fight_id"), "fight_id", "left_anti"))


def results_without_stats(bout_results: DataFrame, bout_stats: DataFrame) -> DataFrame:
    return (latest_results(bout_results).select("fight_id", "event_id", "date")
            .join(bout_stats.select("fight_id"), "fight_id", "left_anti"))


def fighters_without_profile(bout_stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fighters in stored fights with no profile, with the number of current fights they are in."""
    fights = (latest_bout_stats(bout_stats)
              .select(F.explode(F.array_distinct(F.array("r_id", "b_id"))).alias("id"))
              .filter(F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("fights")))
    return (participant_ids(bout_stats).join(profiles.select("id"), "id", "left_anti")
            .join(fights, "id", "left")
            .select("id", F.coalesce("fights", F.lit(0)).cast("bigint").alias("fights")))


def metric_input_rejects(bout_stats: DataFrame) -> DataFrame:
    """Current fights that cannot feed the metrics, with the first missing field."""
    reason = (F.when(F.col("method").isNull(), "missing_method")
              .when(F.col("match_time_sec").isNull(), "missing_time")
              .when(F.col("r_id").isNull() | F.col("b_id").isNull(), "missing_fighter"))
    return (latest_bout_stats(bout_stats).select("fight_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def fight_dates_attached(bout_stats: DataFrame, bout_results: DataFrame) -> DataFrame:
    """Each current fight with its event date as yyyy/MM/dd: the result's date first, else its own."""
    res = latest_results(bout_results).select("fight_id", normalize_date(F.col("date")).alias("_rdate"))
    return (latest_bout_stats(bout_stats).select("fight_id", "event_id", "date")
            .join(res, "fight_id", "left")
            .select("fight_id", "event_id", F.coalesce("_rdate", normalize_date(F.col("date"))).alias("date")))


# Reference SQL (DuckDB, over views named after the stored tables) stating what
# the history queries return; the tests compare the Spark jobs with it.
LATEST_RESULTS_SQL = """
SELECT event_id, fight_id, date, location, winner, winner_id FROM bout_results
QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1
"""

LATEST_PROFILES_SQL = """
SELECT * EXCLUDE (seq) FROM fighter_profiles
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

LATEST_CARD_EVENTS_SQL = """
SELECT event_id, event_name, date, location FROM card_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
"""

LATEST_CARD_BOUTS_SQL = """
SELECT * EXCLUDE (seq) FROM card_bouts
QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1
"""

PARSE_DATE_SQL = ("coalesce(try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%B %d, %Y'), "
                  "try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%b %d, %Y'))::DATE")

NORMALIZE_RESULT_DATES_SQL = f"""
SELECT seq, date AS date_text, strftime({PARSE_DATE_SQL.format(c='date')}, '%Y/%m/%d') AS date FROM bout_results
"""

INGEST_STATE_SQL = f"""
SELECT 'bout_results' AS table_name, count(DISTINCT fight_id)::BIGINT AS distinct_keys, count(*)::BIGINT AS row_count,
       coalesce(max({PARSE_DATE_SQL.format(c='date')}), DATE '1900-01-01') AS latest_date FROM bout_results
UNION ALL
SELECT 'bout_stats', count(DISTINCT fight_id)::BIGINT, count(*)::BIGINT,
       coalesce(max({PARSE_DATE_SQL.format(c='date')}), DATE '1900-01-01') FROM bout_stats
UNION ALL
SELECT 'fighter_profiles', count(DISTINCT id)::BIGINT, count(*)::BIGINT, NULL::DATE FROM fighter_profiles
UNION ALL
SELECT 'card_events', count(DISTINCT event_id)::BIGINT, count(*)::BIGINT,
       coalesce(max({PARSE_DATE_SQL.format(c='date')}), DATE '1900-01-01') FROM card_events
UNION ALL
SELECT 'card_bouts', count(DISTINCT fight_id)::BIGINT, count(*)::BIGINT, NULL::DATE FROM card_bouts
"""

PARTICIPANT_IDS_SQL = """
SELECT DISTINCT id FROM (SELECT r_id AS id FROM bout_stats UNION ALL SELECT b_id FROM bout_stats) WHERE id IS NOT NULL
"""

_LATEST_STATS = "(SELECT * FROM bout_stats QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1)"
_LATEST_RESULTS = "(SELECT * FROM bout_results QUALIFY row_number() OVER (PARTITION BY fight_id ORDER BY seq DESC) = 1)"

FIGHTS_WITHOUT_RESULTS_SQL = f"""
SELECT fight_id, event_id, method FROM {_LATEST_STATS} s
WHERE NOT EXISTS (SELECT 1 FROM bout_results r WHERE r.fight_id = s.fight_id)
"""

RESULTS_WITHOUT_STATS_SQL = f"""
SELECT fight_id, event_id, date FROM {_LATEST_RESULTS} r
WHERE NOT EXISTS (SELECT 1 FROM bout_stats s WHERE s.fight_id = r.fight_id)
"""

FIGHTERS_WITHOUT_PROFILE_SQL = f"""
WITH ids AS ({PARTICIPANT_IDS_SQL}),
     s AS {_LATEST_STATS}
SELECT i.id, (SELECT count(*) FROM s WHERE s.r_id = i.id OR s.b_id = i.id)::BIGINT AS fights
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM fighter_profiles p WHERE p.id = i.id)
"""

METRIC_INPUT_REJECTS_SQL = f"""
SELECT fight_id, CASE WHEN method IS NULL THEN 'missing_method' WHEN match_time_sec IS NULL THEN 'missing_time'
                      ELSE 'missing_fighter' END AS reason
FROM {_LATEST_STATS} WHERE method IS NULL OR match_time_sec IS NULL OR r_id IS NULL OR b_id IS NULL
"""

FIGHT_DATES_ATTACHED_SQL = f"""
SELECT s.fight_id, s.event_id,
       coalesce(strftime({PARSE_DATE_SQL.format(c='r.date')}, '%Y/%m/%d'),
                strftime({PARSE_DATE_SQL.format(c='s.date')}, '%Y/%m/%d')) AS date
FROM {_LATEST_STATS} s LEFT JOIN {_LATEST_RESULTS} r USING (fight_id)
"""
