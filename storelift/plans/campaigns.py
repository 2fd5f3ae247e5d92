"""Campaign jobs: sales selection, weekly rates, arms, measurement and lift.

Every job reads the campaign table, the sales lake (``pos_weekly``) and, where
arms matter, the arm files (``arm_members``) of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.operators import lift as lift_ops
from storelift.operators import measure as measure_ops
from storelift.operators import sales as sales_ops
from storelift.operators import tiers as tier_ops
from storelift.plans.sql_parts import (ARMS_CTE, CAMPAIGN_SALES_CTE, INCREMENTAL_CTE, LABELLED_CTE, LIFT_BASE_CTE,
                                       RATES_CTE, campaign_sales_cte, overall_cte, weekly_lift_ctes, with_ctes)
from storelift.session import scratch_dir
from storelift.tables import Tables

LIFT_TYPES = ("incremental lift", "running rate lift", "historical lift")


# ---------------------------------------------------------------- building blocks

def _campaign_sales(t: Tables, keep_zero: bool = False, periods=("campaign", "history"), by_store: bool = False) -> DataFrame:
    return sales_ops.campaign_sales(t.campaigns, t.pos_weekly, keep_zero=keep_zero, periods=periods, by_store=by_store)


def _rates(t: Tables) -> DataFrame:
    return sales_ops.store_weekly_rate(_campaign_sales(t, by_store=True), by_week=True)


def _arms(t: Tables) -> DataFrame:
    return sales_ops.store_arms(t.arm_members)


def _labelled(t: Tables) -> DataFrame:
    rows = _campaign_sales(t, periods=("campaign",)).drop("period")
    return sales_ops.label_groups(rows, _arms(t))


def _lift_of_type(t: Tables) -> DataFrame:
    """Each campaign's store lifts by its own lift type; unknown types give no rows."""
    kinds = t.campaigns.select("campaign_id", "lift_type").filter(F.col("lift_type").isin(*LIFT_TYPES))
    return lift_ops.lift_by_type(_rates(t), _arms(t), kinds)


# ---------------------------------------------------------------- jobs

def campaign_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign and history sales rows of every campaign, after inclusion and exclusion lists."""
    return _campaign_sales(Tables(spark, folder))


CAMPAIGN_SALES_SQL = with_ctes(CAMPAIGN_SALES_CTE) + " SELECT * FROM campaign_sales"


def store_weekly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly sales rate and raw total per campaign, period and store."""
    return _rates(Tables(spark, folder))


STORE_WEEKLY_RATE_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE) + " SELECT * FROM rates"


def label_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-period sales rows labelled test, control or not reported."""
    return _labelled(Tables(spark, folder)).select("campaign_id", "store_id", "week", "product", "sales_dollars",
                                                   "group_name")


LABEL_GROUPS_SQL = with_ctes(CAMPAIGN_SALES_CTE, ARMS_CTE, LABELLED_CTE) + (
    " SELECT campaign_id, store_id, week, product, sales_dollars, group_name FROM labelled")


def recently_active_stores(spark: SparkSession, folder: str, n_weeks: int = 13) -> DataFrame:
    """Stores whose history covers each of the last n weeks before the latest history week."""
    t = Tables(spark, folder)
    return sales_ops.recently_active_stores(_campaign_sales(t, keep_zero=True, periods=("history",)), n_weeks)


RECENTLY_ACTIVE_STORES_SQL = with_ctes(campaign_sales_cte(keep_zero=True)) + """,
hist AS (SELECT * FROM campaign_sales WHERE period = 'history'),
latest AS (SELECT campaign_id, MAX(week) AS m FROM hist GROUP BY campaign_id)
SELECT h.campaign_id, h.store_id, COUNT(*) AS row_count
FROM hist h JOIN latest l ON h.campaign_id = l.campaign_id
GROUP BY h.campaign_id, h.store_id, l.m
HAVING COUNT(DISTINCT CASE WHEN h.week > l.m - INTERVAL 91 DAY THEN h.week END) = 13"""


def filter_by_quantile(spark: SparkSession, folder: str, p: float = 0.75) -> DataFrame:
    """Campaign stores whose history weekly rate reaches the p-quantile of the campaign's stores."""
    rates = _rates(Tables(spark, folder)).filter(F.col("period") == "history")
    return sales_ops.filter_by_quantile(rates, p).select("campaign_id", "store_id", "avg_sales", "cut")


FILTER_BY_QUANTILE_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE) + """,
h AS (SELECT * FROM rates WHERE period = 'history'),
cuts AS (SELECT campaign_id, quantile_cont(avg_sales, 0.75) AS cut FROM h GROUP BY campaign_id)
SELECT h.campaign_id, h.store_id, h.avg_sales, cuts.cut FROM h JOIN cuts USING (campaign_id)
WHERE h.avg_sales >= cuts.cut"""


def sample_stores(spark: SparkSession, folder: str, n: int = 100, seed: int = 123) -> DataFrame:
    """All sales rows of a seeded sample of exactly min(n, stores) stores per chain."""
    t = Tables(spark, folder)
    return sales_ops.sample_stores(t.pos_weekly, n, seed).select(
        "store_id", "retailer", "week", "product", "sales_dollars", "time_frame")


def weekly_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly test-versus-control sales, stores, averages and lift per campaign."""
    return measure_ops.weekly_lift(_labelled(Tables(spark, folder)))


WEEKLY_LIFT_SQL = with_ctes(CAMPAIGN_SALES_CTE, ARMS_CTE, LABELLED_CTE, weekly_lift_ctes(["campaign_id", "week"])) + (
    " SELECT campaign_id, week, test_sales, control_sales, test_stores, control_stores, test_avg, control_avg,"
    " sales_lift FROM wl")


def weekly_lift_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly lift per campaign and product (exact product text)."""
    labelled = _labelled(Tables(spark, folder)).filter(F.col("product").isNotNull())
    out = measure_ops.weekly_lift(labelled, ("campaign_id", "week", "product"))
    return out.select("campaign_id", "week", *measure_ops.REPORT_COLUMNS, "product")


WEEKLY_LIFT_BY_PRODUCT_SQL = with_ctes(
    CAMPAIGN_SALES_CTE, ARMS_CTE, LABELLED_CTE,
    "labelled_p AS (SELECT * FROM labelled WHERE product IS NOT NULL)",
    weekly_lift_ctes(["campaign_id", "week", "product"], "labelled_p")) + (
    " SELECT campaign_id, week, test_sales, control_sales, test_stores, control_stores, test_avg, control_avg,"
    " sales_lift, product FROM wl")


def overall_lift(spark: SparkSession, folder: str) -> DataFrame:
    """The Overall row of each campaign's weekly report."""
    return measure_ops.overall_lift(weekly_lift(spark, folder))


OVERALL_LIFT_SQL = with_ctes(CAMPAIGN_SALES_CTE, ARMS_CTE, LABELLED_CTE, weekly_lift_ctes(["campaign_id", "week"]),
                             overall_cte(["campaign_id"])) + " SELECT * FROM ov"


def measure_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly lift reports per campaign and report level, each closed by an Overall row.

    Runs the whole measurement into a fresh folder (report tables per
    campaign and level, formatted report, coverage) and returns the reports.
    """
    return run_measurement(spark, folder, scratch_dir(spark, "measurement"))


def measurement_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measurement reports as a lazy result, without writing anything."""
    t = Tables(spark, folder)
    return measure_ops.measure_campaign(_labelled(t), t.campaigns)


_LEVEL_VALUE = ("CASE level WHEN 'store_id' THEN store_id WHEN 'product' THEN product WHEN 'product_cat' THEN product_cat"
                " WHEN 'product_sub_cat' THEN product_sub_cat WHEN 'store_division' THEN store_division"
                " WHEN 'time_frame' THEN time_frame END")

MEASURE_CAMPAIGN_SQL = with_ctes(
    CAMPAIGN_SALES_CTE, ARMS_CTE, LABELLED_CTE,
    """lv0 AS (SELECT l.*, unnest(list_prepend(NULL::VARCHAR, c.levels)) AS level
             FROM labelled l JOIN campaigns c ON l.campaign_id = c.campaign_id)""",
    f"""lv AS (SELECT *, CASE WHEN level IS NULL THEN NULL ELSE {_LEVEL_VALUE} END AS level_value FROM lv0
             WHERE level IS NULL OR ({_LEVEL_VALUE}) IS NOT NULL)""",
    weekly_lift_ctes(["campaign_id", "level", "level_value", "week"], "lv"),
    overall_cte(["campaign_id", "level"])) + """
SELECT campaign_id, level, level_value, strftime(week, '%Y-%m-%d') AS week, test_sales, control_sales, test_stores,
       control_stores, test_avg, control_avg, sales_lift FROM wl
UNION ALL
SELECT campaign_id, level, NULL, 'Overall', test_sales, control_sales, test_stores, control_stores, test_avg,
       control_avg, sales_lift FROM ov"""


def format_lift_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measurement report rendered with currency, percentages and short dates."""
    return measure_ops.format_lift_report(measurement_report(spark, folder))


FORMAT_LIFT_REPORT_SQL = "WITH mc AS (" + MEASURE_CAMPAIGN_SQL + """)
SELECT campaign_id, level, level_value,
  CASE WHEN week = 'Overall' THEN 'Overall' ELSE strftime(CAST(week AS DATE), '%d-%b-%y') END AS week_label,
  '$' || format('{:,}', test_sales) AS test_sales, '$' || format('{:,}', control_sales) AS control_sales,
  CAST(test_stores AS VARCHAR) AS test_stores, CAST(control_stores AS VARCHAR) AS control_stores,
  '$' || CAST(CAST(round_even(test_avg, 0) AS BIGINT) AS VARCHAR) AS test_avg,
  '$' || CAST(CAST(round_even(control_avg, 0) AS BIGINT) AS VARCHAR) AS control_avg,
  CASE WHEN sales_lift IS NULL THEN NULL ELSE printf('%.2f%%', sales_lift) END AS sales_lift
FROM mc"""


def reporting_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting, silent and assigned stores per campaign week and arm."""
    t = Tables(spark, folder)
    return measure_ops.reporting_coverage(_labelled(t), _arms(t))


REPORTING_COVERAGE_SQL = with_ctes(CAMPAIGN_SALES_CTE, ARMS_CTE, LABELLED_CTE) + """,
assigned AS (SELECT campaign_id, COUNT(*) FILTER (WHERE group_name = 'test') AS ta,
                    COUNT(*) FILTER (WHERE group_name = 'control') AS ca FROM arms GROUP BY campaign_id),
rep AS (SELECT campaign_id, week,
               COUNT(DISTINCT store_id) FILTER (WHERE group_name = 'test') AS tr,
               COUNT(DISTINCT store_id) FILTER (WHERE group_name = 'control') AS cr
        FROM labelled GROUP BY campaign_id, week)
SELECT r.campaign_id, r.week, tr AS test_reporting, ta - tr AS test_silent, ta AS test_assigned,
       cr AS control_reporting, ca - cr AS control_silent, ca AS control_assigned
FROM rep r JOIN assigned a ON r.campaign_id = a.campaign_id WHERE tr > 0 AND cr > 0"""


def incremental_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per test store: growth from history to campaign beyond control's mean growth, in percent of it."""
    t = Tables(spark, folder)
    return lift_ops.incremental_lift(_rates(t), _arms(t))


INCREMENTAL_LIFT_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE, INCREMENTAL_CTE) + " SELECT * FROM incremental"


def running_rate_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per test store: campaign rate against control's mean campaign rate, in percent."""
    t = Tables(spark, folder)
    return lift_ops.running_rate_lift(_rates(t), _arms(t))


RUNNING_RATE_LIFT_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE, LIFT_BASE_CTE) + """,
cur_arm AS (SELECT cur.*, arms.group_name FROM cur JOIN arms USING (campaign_id, store_id)),
ctl AS (SELECT campaign_id, AVG(cur) AS c FROM cur_arm WHERE group_name = 'control' GROUP BY campaign_id)
SELECT a.campaign_id, a.store_id, a.cur, a.cur_total,
       CASE WHEN ctl.c = 0 THEN NULL ELSE 100.0 * (a.cur - ctl.c) / ctl.c END AS lift
FROM cur_arm a LEFT JOIN ctl ON a.campaign_id = ctl.campaign_id WHERE a.group_name = 'test'"""


def historical_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per test store: change of its weekly rate from history to campaign, in percent."""
    t = Tables(spark, folder)
    return lift_ops.historical_lift(_rates(t), _arms(t))


HISTORICAL_LIFT_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE, LIFT_BASE_CTE) + """
SELECT campaign_id, store_id, cur, hist, cur_total, hist_total,
       CASE WHEN hist = 0 THEN NULL ELSE 100.0 * (cur - hist) / hist END AS lift
FROM both_periods WHERE group_name = 'test'"""


def write_store_tiers(lifts: DataFrame, out_dir: str) -> DataFrame:
    """Tier stores by their lift; write the tiers, and their counts and shares. Returns the tiers as read back."""
    tiers = tier_ops.tier_stores(lifts)
    tiers.write.mode("errorifexists").parquet(f"{out_dir}/store_tiers")
    written = lifts.sparkSession.read.schema(tiers.schema).parquet(f"{out_dir}/store_tiers")
    tier_ops.tier_counts(written).write.mode("errorifexists").parquet(f"{out_dir}/tier_counts")
    return written


def write_zip_tiers(t: Tables, tiers: DataFrame, out_dir: str) -> DataFrame:
    """Tier the test ZIPs by their stores' tiers; write the list, and the test store rows with their ZIP's tier."""
    kinds = t.campaigns.filter(F.col("lift_type").isin(*LIFT_TYPES)).select("campaign_id")
    test_rows = (t.arm_members.filter(F.col("group_name") == "test").join(F.broadcast(kinds), "campaign_id", "left_semi")
                 .select("campaign_id", "store_id", "zipcode_expanded"))
    zip_tiers = tier_ops.tier_zips(test_rows, tiers)
    zip_tiers.write.mode("errorifexists").parquet(f"{out_dir}/zip_tiers")
    written = t.spark.read.schema(zip_tiers.schema).parquet(f"{out_dir}/zip_tiers")
    (test_rows.filter(F.col("zipcode_expanded").isNotNull())
     .join(written.select("campaign_id", "zipcode_expanded", "io"), ["campaign_id", "zipcode_expanded"])
     .write.mode("errorifexists").parquet(f"{out_dir}/test_store_rows"))
    return written


def tier_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Test stores tiered High (near the mean incremental lift) or Low, written with the tiers' counts and shares."""
    out = write_store_tiers(incremental_lift(spark, folder), scratch_dir(spark, "store-tiers"))
    return out.select("campaign_id", "store_id", "lift", "performance", "lower_edge", "upper_edge")


TIER_STORES_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE, INCREMENTAL_CTE) + """,
st AS (SELECT campaign_id, AVG(lift) AS m, stddev_pop(lift) AS sd FROM incremental WHERE lift IS NOT NULL
       GROUP BY campaign_id),
b AS (SELECT i.campaign_id, i.store_id, i.lift, st.m, st.sd,
             CASE WHEN i.lift < st.m THEN 'lower' ELSE 'upper' END AS side,
             CASE WHEN i.lift IS NOT NULL AND st.sd > 0
                  THEN greatest(0, CAST(floor((abs(i.lift - st.m) / st.sd - 0.10) / 0.01 + 1e-7) AS BIGINT) + 1) END AS step
      FROM incremental i LEFT JOIN st ON i.campaign_id = st.campaign_id),
h AS (SELECT campaign_id, side, step, COUNT(*) AS cnt FROM b WHERE step IS NOT NULL GROUP BY campaign_id, side, step),
r AS (SELECT *, SUM(cnt) OVER (PARTITION BY campaign_id, side ORDER BY step ROWS UNBOUNDED PRECEDING) AS cum,
             SUM(cnt) OVER (PARTITION BY campaign_id, side) AS n FROM h),
cut AS (SELECT campaign_id, MIN(step) FILTER (WHERE side = 'lower' AND cum >= 0.5 * n) AS cut_lo,
               MIN(step) FILTER (WHERE side = 'upper' AND cum >= 0.5 * n) AS cut_hi FROM r GROUP BY campaign_id)
SELECT b.campaign_id, b.store_id, b.lift,
  CASE WHEN b.lift IS NULL THEN 'Low' WHEN b.sd = 0 THEN 'High'
       WHEN b.step <= CASE WHEN b.side = 'lower' THEN c.cut_lo ELSE c.cut_hi END THEN 'High' ELSE 'Low' END AS performance,
  CASE WHEN b.sd > 0 THEN b.m - (0.10 + 0.01 * c.cut_lo) * b.sd END AS lower_edge,
  CASE WHEN b.sd > 0 THEN b.m + (0.10 + 0.01 * c.cut_hi) * b.sd END AS upper_edge
FROM b LEFT JOIN cut c ON b.campaign_id = c.campaign_id"""


def tier_stores_symmetric(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy tiering with one band half-width for both sides."""
    out = tier_ops.tier_stores_symmetric(incremental_lift(spark, folder))
    return out.select("campaign_id", "store_id", "lift", "performance", "half_width")


TIER_STORES_SYMMETRIC_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE, INCREMENTAL_CTE) + """,
st AS (SELECT campaign_id, AVG(lift) AS m, stddev_pop(lift) AS sd, COUNT(lift) AS n FROM incremental
       WHERE lift IS NOT NULL GROUP BY campaign_id),
b AS (SELECT i.campaign_id, i.store_id, i.lift, st.m, st.sd, st.n,
             CASE WHEN i.lift IS NOT NULL AND st.sd > 0
                  THEN greatest(0, CAST(floor((abs(i.lift - st.m) / st.sd - 0.10) / 0.01 + 1e-7) AS BIGINT) + 1) END AS step
      FROM incremental i LEFT JOIN st ON i.campaign_id = st.campaign_id),
h AS (SELECT campaign_id, step, MAX(n) AS n, COUNT(*) AS cnt FROM b WHERE step IS NOT NULL GROUP BY campaign_id, step),
r AS (SELECT *, SUM(cnt) OVER (PARTITION BY campaign_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS cum FROM h),
cut AS (SELECT campaign_id, MIN(step) FILTER (WHERE cum >= 0.5 * n) AS k FROM r GROUP BY campaign_id)
SELECT b.campaign_id, b.store_id, b.lift,
  CASE WHEN b.lift IS NULL THEN 'Low' WHEN b.sd = 0 THEN 'High' WHEN b.step <= c.k THEN 'High' ELSE 'Low' END
    AS performance,
  CASE WHEN b.sd > 0 THEN (0.10 + 0.01 * c.k) * b.sd WHEN b.sd = 0 THEN 0.0 END AS half_width
FROM b LEFT JOIN cut c ON b.campaign_id = c.campaign_id"""


def tier_stores_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy tiering on scaled lift and campaign rate."""
    return tier_ops.tier_stores_2d(incremental_lift(spark, folder))


def optimize_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Store lift by each campaign's lift type, tiered High or Low (limits 0.5 and 0.5).

    Runs the whole optimization into a fresh folder (store and ZIP tiers,
    counts, chart tables) and returns the store tiers.
    """
    return run_optimization(spark, folder, scratch_dir(spark, "optimization"))


def store_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """The optimization's store tiers as a lazy result, without writing anything."""
    tiers = tier_ops.tier_stores(_lift_of_type(Tables(spark, folder)))
    return tiers.select("campaign_id", "store_id", "lift", "performance")


def tier_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Test ZIPs tiered High when any test store targeting them is High after optimization, written with the store rows."""
    return write_zip_tiers(Tables(spark, folder), store_tiers(spark, folder), scratch_dir(spark, "zip-tiers"))


def lift_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Joint and marginal histograms of incremental lift against campaign rate."""
    return lift_ops.lift_histogram(incremental_lift(spark, folder), bins)


LIFT_HISTOGRAM_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE, INCREMENTAL_CTE) + """,
rows_ AS (SELECT * FROM incremental WHERE lift IS NOT NULL),
st AS (SELECT campaign_id, MIN(lift) lmin, MAX(lift) lmax, MIN(cur) cmin, MAX(cur) cmax, AVG(lift) AS mean_lift,
              AVG(cur) AS mean_cur FROM rows_ GROUP BY campaign_id),
b AS (SELECT r.campaign_id,
        CAST(CASE WHEN lmax = lmin THEN 1 ELSE least(10, floor(10 * (lift - lmin) / (lmax - lmin)) + 1) END AS INTEGER) AS lift_bin,
        CAST(CASE WHEN cmax = cmin THEN 1 ELSE least(10, floor(10 * (cur - cmin) / (cmax - cmin)) + 1) END AS INTEGER) AS cur_bin
      FROM rows_ r JOIN st ON r.campaign_id = st.campaign_id),
g AS (SELECT campaign_id, lift_bin, cur_bin, COUNT(*) AS stores FROM b
      GROUP BY GROUPING SETS ((campaign_id, lift_bin, cur_bin), (campaign_id, lift_bin), (campaign_id, cur_bin), (campaign_id)))
SELECT g.campaign_id, g.lift_bin, g.cur_bin, g.stores, st.mean_lift, st.mean_cur FROM g JOIN st USING (campaign_id)"""


def lift_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Kernel density curve of incremental lift per campaign."""
    return lift_ops.lift_density(incremental_lift(spark, folder), points)


LIFT_DENSITY_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE, INCREMENTAL_CTE) + """,
rows_ AS (SELECT * FROM incremental WHERE lift IS NOT NULL),
st AS (SELECT campaign_id, COUNT(*) AS n, stddev_samp(lift) AS s, MIN(lift) AS lo, MAX(lift) AS hi
       FROM rows_ GROUP BY campaign_id HAVING COUNT(*) >= 2 AND stddev_samp(lift) > 0),
h AS (SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM st),
grid AS (SELECT campaign_id, n, h, CAST(j AS INTEGER) AS point_no,
                (lo - 3.0 * h) + j * ((hi + 3.0 * h) - (lo - 3.0 * h)) / 199 AS x
         FROM h, range(200) t(j))
SELECT g.campaign_id, g.point_no, g.x,
       SUM(exp(-pow(g.x - r.lift, 2) / (2.0 * pow(g.h, 2)))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN rows_ r ON g.campaign_id = r.campaign_id
GROUP BY g.campaign_id, g.point_no, g.x, g.n, g.h"""


# ---------------------------------------------------------------- end-to-end jobs with outputs

REPORT_SCHEMA = ("campaign_id bigint, level string, level_value string, week string, test_sales bigint, "
                 "control_sales bigint, test_stores bigint, control_stores bigint, test_avg double, "
                 "control_avg double, sales_lift double")


def run_measurement(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Measure every campaign and write its report tables under ``out_dir``.

    Writes one report table per campaign and level (Parquet partitioned by
    campaign and level), the formatted report (CSV per campaign) and the
    reporting coverage. Returns the reports as read back.
    """
    t = Tables(spark, folder)
    labelled = _labelled(t)
    report = measure_ops.measure_campaign(labelled, t.campaigns)
    report.write.mode("errorifexists").partitionBy("campaign_id", "level").parquet(f"{out_dir}/reports")
    written = spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/reports").select(
        *[c.split()[0] for c in REPORT_SCHEMA.split(", ")])
    measure_ops.format_lift_report(written).write.mode("errorifexists").partitionBy("campaign_id").csv(
        f"{out_dir}/formatted", header=True)
    measure_ops.reporting_coverage(labelled, _arms(t)).write.mode("errorifexists").partitionBy("campaign_id").parquet(
        f"{out_dir}/coverage")
    return written


def run_optimization(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Tier every campaign's test stores and ZIPs and write the results under ``out_dir``.

    Campaigns with an unknown lift type are written to ``rejected_campaigns``
    and yield no rows. Writes store tiers, tier counts and shares, test store
    rows with their ZIP tier, the ZIP tier list, and the histogram and
    density tables. Returns the store tiers as read back.
    """
    t = Tables(spark, folder)
    t.campaigns.filter(~F.col("lift_type").isin(*LIFT_TYPES)).select(
        "campaign_id", "campaign_name", "lift_type").write.mode("errorifexists").parquet(f"{out_dir}/rejected_campaigns")
    lifts = _lift_of_type(t)
    # Store lifts feed the tiers and both chart tables; write them once and read them back.
    lifts.write.mode("errorifexists").parquet(f"{out_dir}/store_lifts")
    lifts = spark.read.schema(lifts.schema).parquet(f"{out_dir}/store_lifts")
    tiers = write_store_tiers(lifts, out_dir)
    write_zip_tiers(t, tiers, out_dir)
    lift_ops.lift_histogram(lifts).write.mode("errorifexists").parquet(f"{out_dir}/lift_histogram")
    lift_ops.lift_density(lifts).write.mode("errorifexists").parquet(f"{out_dir}/lift_density")
    return tiers.select("campaign_id", "store_id", "lift", "performance")
