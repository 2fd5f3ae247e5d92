"""Reusable DuckDB SQL fragments for the reference queries of the jobs."""

from __future__ import annotations


def campaign_sales_cte(keep_zero: bool = False) -> str:
    zero = "" if keep_zero else "AND (s.sales_dollars IS NULL OR s.sales_dollars <> 0)"
    return f"""
periods AS (
  SELECT campaign_id, retailer, brand, include_products, exclude_stores, 'campaign' AS period,
         campaign_start AS period_start, campaign_end AS period_end FROM campaigns
  UNION ALL
  SELECT campaign_id, retailer, brand, include_products, exclude_stores, 'history',
         history_start, history_end FROM campaigns),
campaign_sales AS (
  SELECT p.campaign_id, p.period, s.store_id, s.week, s.product, s.product_cat, s.product_sub_cat,
         s.store_division, s.sales_dollars, s.time_frame
  FROM pos_weekly s JOIN periods p
    ON s.retailer = p.retailer AND s.brand = p.brand AND s.week BETWEEN p.period_start AND p.period_end
  WHERE (p.include_products IS NULL OR list_contains(p.include_products, s.product))
    AND (p.exclude_stores IS NULL OR NOT coalesce(list_contains(p.exclude_stores, s.store_id), false))
    {zero})"""


CAMPAIGN_SALES_CTE = campaign_sales_cte()

RATES_CTE = """
rated AS (
  SELECT *, CASE time_frame WHEN 'weekly' THEN 1.0 WHEN 'monthly' THEN 4.0 WHEN 'quarterly' THEN 13.0
                            WHEN 'halfyearly' THEN 26.0 WHEN 'yearly' THEN 52.0 END::DOUBLE AS wk
  FROM campaign_sales),
store_weeks AS (
  SELECT campaign_id, period, store_id, week,
         SUM(CASE WHEN wk IS NOT NULL THEN coalesce(sales_dollars, 0) / wk END) AS rate,
         SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS total
  FROM rated GROUP BY campaign_id, period, store_id, week),
rates AS (
  SELECT campaign_id, period, store_id, AVG(rate) AS avg_sales, CAST(SUM(total) AS DOUBLE) AS total_sales
  FROM store_weeks GROUP BY campaign_id, period, store_id HAVING COUNT(rate) > 0)"""

ARMS_CTE = """
arms AS (
  SELECT campaign_id, store_id,
         CASE WHEN bool_or(group_name = 'control') THEN 'control' ELSE 'test' END AS group_name
  FROM arm_members GROUP BY campaign_id, store_id)"""

LABELLED_CTE = """
labelled AS (
  SELECT cs.campaign_id, cs.store_id, cs.week, cs.product, cs.product_cat, cs.product_sub_cat,
         cs.store_division, cs.sales_dollars, cs.time_frame, coalesce(a.group_name, 'not reported') AS group_name
  FROM campaign_sales cs LEFT JOIN arms a ON cs.campaign_id = a.campaign_id AND cs.store_id = a.store_id
  WHERE cs.period = 'campaign')"""


def weekly_lift_ctes(keys: list[str], source: str = "labelled") -> str:
    k = ", ".join(keys)
    return f"""
per_store AS (
  SELECT {k}, group_name, store_id, SUM(CAST(coalesce(sales_dollars, 0) AS DECIMAL(18,2))) AS store_sales
  FROM {source} WHERE group_name IN ('test', 'control') GROUP BY {k}, group_name, store_id),
per_key AS (
  SELECT {k},
    CAST(SUM(store_sales) FILTER (WHERE group_name = 'test') AS DOUBLE) AS t,
    COUNT(*) FILTER (WHERE group_name = 'test') AS test_stores,
    CAST(SUM(store_sales) FILTER (WHERE group_name = 'control') AS DOUBLE) AS c,
    COUNT(*) FILTER (WHERE group_name = 'control') AS control_stores
  FROM per_store GROUP BY {k}),
wl0 AS (
  SELECT {k}, CAST(round_even(t, 0) AS BIGINT) AS test_sales, CAST(round_even(c, 0) AS BIGINT) AS control_sales,
         test_stores, control_stores,
         round_even(t / test_stores * 100, 0) / 100 AS test_avg,
         round_even(c / control_stores * 100, 0) / 100 AS control_avg
  FROM per_key WHERE test_stores > 0 AND control_stores > 0),
wl AS (
  SELECT *, CASE WHEN control_avg = 0 THEN NULL
                 ELSE round_even(100.0 * (test_avg - control_avg) / control_avg * 100, 0) / 100 END AS sales_lift
  FROM wl0)"""


def overall_cte(keys: list[str], source: str = "wl") -> str:
    k = ", ".join(keys)
    return f"""
ov0 AS (
  SELECT {k},
    CAST(round_even(SUM(test_sales) / COUNT(*), 0) AS BIGINT) AS test_sales,
    CAST(round_even(SUM(control_sales) / COUNT(*), 0) AS BIGINT) AS control_sales,
    CAST(round_even(SUM(test_stores) / COUNT(*), 0) AS BIGINT) AS test_stores,
    CAST(round_even(SUM(control_stores) / COUNT(*), 0) AS BIGINT) AS control_stores
  FROM {source} GROUP BY {k}),
ov1 AS (
  SELECT *, CASE WHEN test_stores = 0 THEN NULL ELSE test_sales::DOUBLE / test_stores::DOUBLE END AS tr,
            CASE WHEN control_stores = 0 THEN NULL ELSE control_sales::DOUBLE / control_stores::DOUBLE END AS cr
  FROM ov0),
ov AS (
  SELECT {k}, test_sales, control_sales, test_stores, control_stores,
    round_even(tr * 100, 0) / 100 AS test_avg, round_even(cr * 100, 0) / 100 AS control_avg,
    CASE WHEN cr = 0 THEN NULL ELSE round_even(100.0 * (tr - cr) / cr * 100, 0) / 100 END AS sales_lift
  FROM ov1)"""


LIFT_BASE_CTE = """
cur AS (SELECT campaign_id, store_id, avg_sales AS cur, total_sales AS cur_total FROM rates WHERE period = 'campaign'),
hist AS (SELECT campaign_id, store_id, avg_sales AS hist, total_sales AS hist_total FROM rates WHERE period = 'history'),
both_periods AS (
  SELECT cur.*, hist.hist, hist.hist_total, arms.group_name FROM cur
  JOIN hist ON cur.campaign_id = hist.campaign_id AND cur.store_id = hist.store_id
  JOIN arms ON cur.campaign_id = arms.campaign_id AND cur.store_id = arms.store_id)"""

INCREMENTAL_CTE = LIFT_BASE_CTE + """,
control_change AS (
  SELECT campaign_id, AVG(cur) - AVG(hist) AS d FROM both_periods WHERE group_name = 'control' GROUP BY campaign_id),
incremental AS (
  SELECT b.campaign_id, b.store_id, b.cur, b.hist, b.cur_total, b.hist_total, b.cur - b.hist AS change,
         CASE WHEN d.d = 0 THEN NULL ELSE 100.0 * ((b.cur - b.hist) - d.d) / d.d END AS lift
  FROM both_periods b LEFT JOIN control_change d ON b.campaign_id = d.campaign_id
  WHERE b.group_name = 'test')"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts)
