"""Sums per store move each sale once, however many campaigns share it."""

import datetime as dt
import re

import pytest

from storelift.operators import  sales, tiers
from storelift.plans import campaigns


@pytest.fixture(scope="module")
def shared_sales(spark, tmp_path_factory):
    """Made-up tables in which three campaigns of one chain and brand share the same sales."""
    folder = str(tmp_path_factory.mktemp("shared"))
    day = dt.date(2024, 1, 6)
    weeks = [day + dt.timedelta(days=7 * k) for k in range(8)]
    sales = [(f"shop_{s}", "shop", "tea", w, "green tea" if s % 2 else "black tea", None, None, None, 10.0 * (s + 1) + k, "weekly")
             for s in range(6) for k, w in enumerate(weeks)]
    spark.createDataFrame(sales, "store_id string, retailer string, brand string, week date, product string, product_cat string, "
                          "product_sub_cat string, store_division string, sales_dollars double, time_frame string"
                          ).write.parquet(f"{folder}/pos_weekly.parquet")
    rows = [(c, "shop", "tea", weeks[4], weeks[7], weeks[0], weeks[3], products, stores, "incremental lift")
            for c, products, stores in ((1, None, None), (2, ["green tea"], None), (3, None, ["shop_0"]))]
    spark.createDataFrame(rows, "campaign_id long, retailer string, brand string, campaign_start date, campaign_end date, history_start date, "
                          "history_end date, include_products array<string>, exclude_stores array<string>, lift_type string"
                          ).write.parquet(f"{folder}/campaigns.parquet")
    arms = [(c, "test" if s < 3 else "control", f"shop_{s}", "00501", True) for c in (1, 2, 3) for s in range(6)]
    spark.createDataFrame(arms, "campaign_id long, group_name string, store_id string, zipcode_expanded string, is_original_zipcode boolean"
                          ).write.parquet(f"{folder}/arm_members.parquet")
    return folder


def moved_weeks(df) -> list[str]:
    """The shuffles of a plan that deal out rows by campaign and week."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(campaign_id" in line and "week#" in line]


def test_rates_of_campaigns_that_share_sales(spark, shared_sales):
    found = {(r["campaign_id"], r["store_id"], r["period"]): r["avg_sales"] for r in campaigns.store_weekly_rate(spark, shared_sales).collect()}
    stores = {1: range(6), 2: (1, 3, 5), 3: range(1, 6)}
    assert found == {(c, f"shop_{s}", period): 10.0 * (s + 1) + extra
                     for c, own in stores.items() for s in own for period, extra in (("history", 1.5), ("campaign", 5.5))}


@pytest.fixture(scope="module")
def reach(spark):
    """Made-up scores of three stores in two campaigns, and the ZIPs around the stores."""
    scores = spark.createDataFrame([(c, f"shop_{s}", float(s)) for c in (1, 2) for s in range(3)], "campaign_id long, store_id string, score double")
    pairs = [("shop_0", "00501", True, 0), ("shop_0", "00502", False, 2), ("shop_1", "00502", True, 1), ("shop_1", "00503", False, 4),
             ("shop_2", "00503", True, None)]
    expansion = spark.createDataFrame([(*p, True) for p in pairs], "store_id string, zipcode_expanded string, is_original_zipcode boolean, radius int, validated boolean")
    return scores, expansion


def exchanges(df, *keys: str) -> int:
    """How many shuffles of a plan deal out rows by all of these columns."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line and all(f"{key}#" in line for key in keys) for line in plan.splitlines())


def sums_by_campaign_week(df) -> list[str]:
    """The aggregates of a plan that hold one sum for every campaign, store and week."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if re.search(r"Aggregate\(keys=\[[^\]]*campaign_id#[^\]]*week#", line)]


def tiered_stores(spark, folder):
    return tiers.tier_stores(campaigns.incremental_lift(spark, folder))


@pytest.mark.parametrize("job", [campaigns.incremental_lift, campaigns.running_rate_lift, campaigns.historical_lift, tiered_stores], ids=lambda job: job.__name__)
def test_no_sums_are_held_for_every_campaign_and_week(spark, shared_sales, job):
    assert sums_by_campaign_week(job(spark, shared_sales)) == []


def test_a_campaign_listed_twice_counts_its_sales_twice_a_week(spark, shared_sales):
    periods = spark.read.parquet(f"{shared_sales}/campaigns.parquet").where("campaign_id = 2")
    lake = spark.read.parquet(f"{shared_sales}/pos_weekly.parquet")
    rates = sales.store_weekly_rate(sales.campaign_sales(periods.union(periods), lake, by_store=True), by_week=True)
    assert {(r["store_id"], r["period"]): r["avg_sales"] for r in rates.collect()} == {
        (f"shop_{s}", period): 2 * (10.0 * (s + 1) + extra) for s in (1, 3, 5) for period, extra in (("history", 1.5), ("campaign", 5.5))}
