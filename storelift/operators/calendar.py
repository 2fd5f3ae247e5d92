"""Campaign calendars: days that campaigns of the same chain and brand share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.operators.sales import campaign_periods

# Counted combinations: (period of the smaller campaign id, period of the other) by output column.
SHARED_DAYS = {
    "campaign_days": ("campaign", "campaign"),
    "history_days": ("history", "history"),
    "campaign_in_other_history_days": ("campaign", "history"),
    "history_in_other_campaign_days": ("history", "campaign"),
}


def merge_calendars(running: DataFrame, planned: DataFrame) -> DataFrame:
    """All campaigns of both tables; a planned one that already runs is taken from ``running``."""
    return running.unionByName(planned.join(running.select("campaign_id"), "campaign_id", "left_anti"), allowMissingColumns=True)


def shared_days(campaigns: DataFrame) -> DataFrame:
    """Pairs of campaigns of one chain and brand whose periods overlap, with the days that they share.

    Periods include both their dates; one that ends before it starts is empty.
    Each period is copied into the months that it touches, and periods meet
    only in the month in which their overlap begins. So a chain with a long
    list of campaigns is compared month by month, and no overlap counts twice.
    """
    periods = campaign_periods(campaigns).filter("period_start <= period_end").select(
        "campaign_id", "retailer", "brand", "period", "period_start", "period_end",
        F.explode(F.expr("sequence(trunc(period_start, 'MM'), trunc(period_end, 'MM'), interval 1 month)")).alias("month"))
    others = periods.select("retailer", "brand", "month", F.col("campaign_id").alias("other_campaign_id"),
                            F.col("period").alias("other_period"), F.col("period_start").alias("other_start"),
                            F.col("period_end").alias("other_end"))
    begin = F.greatest("period_start", "other_start")
    days = F.datediff(F.least("period_end", "other_end"), begin) + 1
    pairs = (periods.join(others, ["retailer", "brand", "month"])
             .filter((F.col("campaign_id") < F.col("other_campaign_id")) & (days > 0) & (F.trunc(begin, "MM") == F.col("month"))))
    return pairs.groupBy("campaign_id", "other_campaign_id", "retailer", "brand").agg(*[
        F.sum(F.when((F.col("period") == own) & (F.col("other_period") == other), days).otherwise(0)).alias(name)
        for name, (own, other) in SHARED_DAYS.items()])
