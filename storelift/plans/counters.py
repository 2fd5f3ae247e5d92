"""Ad counter jobs over the raw counter lines (``counter_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelift.operators import counters
from storelift.session import scratch_dir
from storelift.tables import Tables


def _parsed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return counters.parse_counter_lines(Tables(spark, folder).counter_lines)


def parse_counter_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed counter rows of every readable line."""
    return _parsed(spark, folder)[0]


def quarantined_counter_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counter lines that could not be read, with the reason."""
    return _parsed(spark, folder)[1]


PARSED_COUNTERS_CTE = """
parts AS (
  SELECT file_name, line_no, trim(line) AS l,
         CASE WHEN starts_with(file_name, 'metadsrow_') THEN 3 WHEN starts_with(file_name, 'dsrow_') THEN 2 END AS expected,
         TRY_CAST(regexp_extract(file_name, '_([^_]*)\\.json$', 1) AS DATE) AS date
  FROM counter_lines),
split_ AS (
  SELECT *, string_split(split_part(l, '||', 1), '_') AS ids,
         CASE WHEN position('||' IN l) > 0 THEN substr(l, position('||' IN l) + 2) END AS j
  FROM parts),
typed AS (
  SELECT *, CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.imp') AS BIGINT) END AS imp,
            CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.clicks') AS BIGINT) END AS clicks,
            CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.ctr') AS DOUBLE) END AS ctr
  FROM split_),
parsed AS (
  SELECT file_name, line_no, ids[1] AS ad_id, ids[2] AS dsrow_id, CASE WHEN expected = 3 THEN ids[3] END
         AS metadata_dsrow_id, date, imp, clicks, ctr
  FROM typed
  WHERE date IS NOT NULL AND expected IS NOT NULL AND j IS NOT NULL AND len(ids) = expected
    AND imp IS NOT NULL AND clicks IS NOT NULL AND ctr IS NOT NULL)"""

PARSE_COUNTER_LINES_SQL = "WITH " + PARSED_COUNTERS_CTE.strip() + " SELECT * FROM parsed"


def daily_counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """One-day impression and click deltas per creative row where the previous day exists."""
    return counters.daily_counter_deltas(parse_counter_lines(spark, folder))


DAILY_COUNTER_DELTAS_SQL = "WITH " + PARSED_COUNTERS_CTE.strip() + """,
snaps AS (SELECT DISTINCT ad_id, dsrow_id, metadata_dsrow_id, date, imp, clicks, ctr FROM parsed)
SELECT a.ad_id, a.dsrow_id, a.metadata_dsrow_id, a.date, a.imp, a.clicks, a.ctr, a.imp - b.imp AS imp_1day,
       a.clicks - b.clicks AS clicks_1day
FROM snaps a JOIN snaps b ON a.ad_id = b.ad_id AND a.dsrow_id = b.dsrow_id
  AND a.metadata_dsrow_id IS NOT DISTINCT FROM b.metadata_dsrow_id AND b.date = a.date - 1"""


def load_counter_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load counters end to end into a fresh folder and return the daily deltas read back."""
    return run_counter_load(spark, folder, scratch_dir(spark, "counters"))


LOAD_COUNTER_SNAPSHOTS_SQL = DAILY_COUNTER_DELTAS_SQL


def run_counter_load(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write quarantined lines, typed snapshots (partitioned by date) and daily deltas under ``out_dir``."""
    good, bad = _parsed(spark, folder)
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    good.write.mode("errorifexists").partitionBy("date").parquet(f"{out_dir}/snapshots")
    snapshots = spark.read.parquet(f"{out_dir}/snapshots")
    counters.daily_counter_deltas(snapshots).write.mode("errorifexists").parquet(f"{out_dir}/daily_deltas")
    return spark.read.parquet(f"{out_dir}/daily_deltas")


def week_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Sunday week start and Saturday week end of every counter snapshot date."""
    return counters.counter_week_bounds(Tables(spark, folder).counter_lines)


WEEK_BOUNDS_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '_([^_]*)\\.json$', 1) AS DATE) AS date FROM counter_lines)
SELECT date, date - CAST(dayofweek(date) AS INTEGER) AS week_start, date + CAST(6 - dayofweek(date) AS INTEGER) AS week_end
FROM d WHERE date IS NOT NULL"""


def creative_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Thompson-sampling share of 1,000 impressions per main creative row of each ad."""
    return counters.creative_allocation(counters.latest_creatives(parse_counter_lines(spark, folder)))
