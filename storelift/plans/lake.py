"""Jobs over the whole sales lake (``pos_weekly``): statistics and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelift.functions.text import replace_pattern
from storelift.operators import profile, stats
from storelift.session import scratch_dir
from storelift.tables import Tables


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).pos_weekly


def average_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly sales per store over the weeks in which the store appears."""
    return stats.average_sales(_sales(spark, folder), "store_id").select("store_id", "total_sales", "weeks",
                                                                          "avg_sales")


AVERAGE_SALES_SQL = """
WITH w AS (SELECT store_id, week, SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS s
           FROM pos_weekly WHERE store_id IS NOT NULL GROUP BY store_id, week)
SELECT store_id, CAST(SUM(s) AS DOUBLE) AS total_sales, COUNT(*) AS weeks,
       CAST(SUM(s) AS DOUBLE) / COUNT(*) AS avg_sales
FROM w GROUP BY store_id"""


def average_sales_all_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly sales per product over every week observed in the table."""
    return stats.average_sales_all_weeks(_sales(spark, folder), "product")


AVERAGE_SALES_ALL_WEEKS_SQL = """
WITH w AS (SELECT COUNT(DISTINCT week) AS n FROM pos_weekly)
SELECT product, CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total_sales,
       CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) / MAX(w.n) AS avg_sales
FROM pos_weekly, w WHERE product IS NOT NULL GROUP BY product"""


def average_sales_since_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly sales per product over the observed weeks from its first sale on."""
    return stats.average_sales_since_launch(_sales(spark, folder), "product")


AVERAGE_SALES_SINCE_LAUNCH_SQL = """
WITH p AS (SELECT product, MIN(week) AS first_week,
                  CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total
           FROM pos_weekly WHERE product IS NOT NULL GROUP BY product),
wk AS (SELECT DISTINCT week FROM pos_weekly)
SELECT p.product, p.first_week, COUNT(*) AS weeks, MAX(p.total) / COUNT(*) AS avg_sales
FROM p JOIN wk ON wk.week >= p.first_week GROUP BY p.product, p.first_week"""


def fill_missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's weekly series completed with zero rows for table weeks it lacks."""
    return stats.fill_missing_weeks(_sales(spark, folder), "store_id")


FILL_MISSING_WEEKS_SQL = """
WITH wk AS (SELECT DISTINCT week FROM pos_weekly), st AS (SELECT DISTINCT store_id FROM pos_weekly),
seen AS (SELECT DISTINCT store_id, week FROM pos_weekly)
SELECT store_id, week, sales_dollars, false AS filled FROM pos_weekly
UNION ALL
SELECT st.store_id, wk.week, 0.0, true FROM st CROSS JOIN wk
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.store_id = st.store_id AND seen.week = wk.week)"""


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per product, largest first, with the mean of the totals."""
    return stats.total_sales(_sales(spark, folder), "product").orderBy("total_sales", ascending=False)


TOTAL_SALES_SQL = """
WITH t AS (SELECT product, CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
           FROM pos_weekly WHERE product IS NOT NULL GROUP BY product)
SELECT product, total_sales, (SELECT AVG(total_sales) FROM t) AS mean_total FROM t"""


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stores, products and weeks per chain."""
    return stats.distinct_counts(_sales(spark, folder))


DISTINCT_COUNTS_SQL = """
SELECT retailer, 'store_id' AS column_name, COUNT(DISTINCT store_id) AS distinct_count FROM pos_weekly GROUP BY retailer
UNION ALL SELECT retailer, 'product', COUNT(DISTINCT product) FROM pos_weekly GROUP BY retailer
UNION ALL SELECT retailer, 'week', COUNT(DISTINCT week) FROM pos_weekly GROUP BY retailer"""


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sales week per chain and brand."""
    return stats.date_range(_sales(spark, folder))


DATE_RANGE_SQL = "SELECT retailer, brand, MIN(week) AS first_week, MAX(week) AS last_week FROM pos_weekly GROUP BY ALL"


def _profile_sql(key: str, with_avg: bool) -> str:
    avg = ", round_even(k.w * 100, 0) / 100 AS sales_avg" if with_avg else ""
    return f"""
WITH wk AS (SELECT retailer, {key}, week, SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS s
            FROM pos_weekly WHERE {key} IS NOT NULL GROUP BY retailer, {key}, week),
k AS (SELECT retailer, {key}, CAST(SUM(s) AS DOUBLE) AS sales_sum, COUNT(*) AS week_count, MAX(week) AS last_week,
             CAST(SUM(s) AS DOUBLE) / COUNT(*) AS w FROM wk GROUP BY retailer, {key}),
r AS (SELECT retailer, MAX(week) AS latest,
             CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total
      FROM pos_weekly GROUP BY retailer)
SELECT k.retailer, k.{key}, k.sales_sum,
       CAST(CAST(round_even(100 * k.sales_sum / r.total, 0) AS BIGINT) AS VARCHAR) || '%' AS sales_sum_share
       {avg},
       k.week_count, k.last_week > r.latest - INTERVAL 91 DAY AS recent
FROM k JOIN r ON k.retailer = r.retailer"""


def product_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and product: total, share, weeks sold and recency, written with the counts of recent products."""
    return run_product_profile(spark, folder, scratch_dir(spark, "product-profile"))


PRODUCT_PROFILE_SQL = _profile_sql("product", with_avg=False)


def store_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and store: total, share, weekly average, weeks reporting and recency, written with the counts of stores."""
    return run_store_profile(spark, folder, scratch_dir(spark, "store-profile"))


STORE_PROFILE_SQL = _profile_sql("store_id", with_avg=True)


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and week: dollars, units, reporting stores and products."""
    return profile.weekly_trend(_sales(spark, folder))


WEEKLY_TREND_SQL = """
SELECT retailer, week, CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) AS sales_dollars,
       SUM(coalesce(sales_units, 0)) AS sales_units, COUNT(DISTINCT store_id) AS stores,
       COUNT(DISTINCT product) AS products
FROM pos_weekly GROUP BY retailer, week"""


def average_sales_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, extremes and mean of per-store and per-product weekly averages."""
    return profile.average_sales_spread(_sales(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten best-selling products of each chain."""
    return profile.top_products(_sales(spark, folder), n)


TOP_PRODUCTS_SQL = """
WITH t AS (SELECT retailer, product, CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
           FROM pos_weekly WHERE product IS NOT NULL GROUP BY retailer, product),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY retailer ORDER BY total_sales DESC, product COLLATE "C" ASC) AS INTEGER)
             AS sales_rank FROM t)
SELECT retailer, sales_rank, product, total_sales FROM r WHERE sales_rank <= 10"""


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each store's weekly reporting."""
    return profile.reporting_gaps(_sales(spark, folder))


REPORTING_GAPS_SQL = """
WITH w AS (SELECT DISTINCT store_id, week FROM pos_weekly),
l AS (SELECT store_id, lag(week) OVER (PARTITION BY store_id ORDER BY week) AS prev_week, week FROM w)
SELECT store_id, prev_week, week, CAST(week - prev_week AS INTEGER) AS gap_days,
       CAST((week - prev_week) // 7 - 1 AS INTEGER) AS missing_weeks
FROM l WHERE prev_week IS NOT NULL AND week - prev_week > 7"""


def lake_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts per chain."""
    return profile.lake_quality_report(_sales(spark, folder))


LAKE_QUALITY_REPORT_SQL = """
WITH dd AS (SELECT *, COUNT(*) AS c FROM pos_weekly GROUP BY ALL),
rep AS (SELECT retailer, SUM(c) - COUNT(*) AS repeated_rows FROM dd GROUP BY retailer)
SELECT p.retailer, COUNT(*) AS row_count, MAX(rep.repeated_rows) AS repeated_rows,
  COUNT(*) FILTER (WHERE sales_dollars = 0) AS zero_sales, COUNT(*) FILTER (WHERE sales_dollars < 0) AS negative_sales,
  COUNT(*) FILTER (WHERE sales_dollars IS NULL) AS null_sales,
  COUNT(*) FILTER (WHERE time_frame NOT IN ('weekly', 'monthly', 'quarterly', 'halfyearly', 'yearly')
                   OR time_frame IS NULL) AS unknown_time_frame,
  COUNT(*) FILTER (WHERE loaded_at > CAST(week + INTERVAL 28 DAY AS TIMESTAMP)) AS late_rows,
  COUNT(DISTINCT source_file) AS source_files
FROM pos_weekly p JOIN rep ON p.retailer = rep.retailer GROUP BY p.retailer"""


def product_stem(spark: SparkSession, folder: str) -> DataFrame:
    """Product stems (text before the first hyphen) with product counts and sales."""
    return profile.product_stems(_sales(spark, folder))


PRODUCT_STEM_SQL = """
SELECT split_part(product, '-', 1) AS stem, COUNT(DISTINCT product) AS products,
       CAST(SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS DOUBLE) AS sales_dollars
FROM pos_weekly WHERE product IS NOT NULL GROUP BY 1"""


def space_pack_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Product names with a space between a pack size and its unit ('12OZ' to '12 OZ'), in all places or only the first."""
    names = _sales(spark, folder).select("product").distinct()
    return names.select("product", *[replace_pattern("product", r"([0-9]+)(oz|ct|pk)", r"\1 \2", count=count).alias(name)
                                     for name, count in (("all_replaced", None), ("first_replaced", 1))])


SPACE_PACK_SIZES_SQL = r"""
SELECT DISTINCT product, regexp_replace(product, '([0-9]+)(oz|ct|pk)', '\1 \2', 'gi') AS all_replaced,
       regexp_replace(product, '([0-9]+)(oz|ct|pk)', '\1 \2', 'i') AS first_replaced FROM pos_weekly"""


def fiscal_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Retail fiscal year and week of every sales week."""
    return profile.fiscal_weeks(_sales(spark, folder))


FISCAL_WEEKS_SQL = """
WITH w AS (SELECT DISTINCT week FROM pos_weekly),
s AS (SELECT week, year(week) AS y,
             make_date(year(week), 2, 1) + CAST((7 - dayofweek(make_date(year(week), 2, 1))) % 7 AS INTEGER) AS st
      FROM w),
f AS (SELECT week, CASE WHEN week < st THEN y - 1 ELSE y END AS fy FROM s),
g AS (SELECT week, fy, make_date(fy, 2, 1) + CAST((7 - dayofweek(make_date(fy, 2, 1))) % 7 AS INTEGER) AS st FROM f)
SELECT week, CAST(fy AS INTEGER) AS fiscal_year, CAST((week - st) // 7 + 1 AS INTEGER) AS fiscal_week,
       CAST(st + CAST(7 * ((week - st) // 7 + 1) - 1 AS INTEGER) AS DATE) AS fiscal_week_end
FROM g"""


def _write_profile(table: DataFrame, path: str, counts: dict[str, str]) -> DataFrame:
    """Write a profile, and next to it the counts and shares of its rows by each of the given columns."""
    table.write.mode("errorifexists").parquet(path)
    written = table.sparkSession.read.schema(table.schema).parquet(path)
    for column, counts_path in counts.items():
        profile.counts_by(written, column).write.mode("errorifexists").parquet(counts_path)
    return written


def run_product_profile(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the product profile, and product counts and shares per recent flag."""
    return _write_profile(profile.product_profile(_sales(spark, folder)), f"{out_dir}/product_profile",
                          {"recent": f"{out_dir}/product_counts_by_recent"})


def run_store_profile(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the store profile, and store counts and shares per week count and per recent flag."""
    return _write_profile(profile.store_profile(_sales(spark, folder)), f"{out_dir}/store_profile",
                          {"week_count": f"{out_dir}/store_counts_by_weeks", "recent": f"{out_dir}/store_counts_by_recent"})


def run_profiles(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the product and store profiles and their count tables under ``out_dir``."""
    run_product_profile(spark, folder, out_dir)
    run_store_profile(spark, folder, out_dir)
