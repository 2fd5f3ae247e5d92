"""Per-store lift between periods and arms, and the charts' numbers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.functions.numeric import percent_change
from storelift.operators.common import per_campaign


def store_periods(rates: DataFrame, arms: DataFrame) -> DataFrame:
    """One row per assigned store: campaign and history rates and totals side by side, with its arm."""
    is_cur = F.col("period") == "campaign"
    is_hist = F.col("period") == "history"
    wide = rates.groupBy("campaign_id", "store_id").agg(
        F.max(F.when(is_cur, F.col("avg_sales"))).alias("cur"), F.max(F.when(is_cur, F.col("total_sales"))).alias("cur_total"),
        F.max(F.when(is_hist, F.col("avg_sales"))).alias("hist"),
        F.max(F.when(is_hist, F.col("total_sales"))).alias("hist_total"))
    return wide.join(arms, ["campaign_id", "store_id"])


def store_lifts(periods: DataFrame) -> DataFrame:
    """All three lifts of every test store from one pass over ``store_periods``.

    incremental: 100·((cur − hist) − D)/D, D = control's mean cur − mean hist,
    stores with both periods only; running rate: 100·(cur − C)/C, C =
    control's mean cur; historical: 100·(cur − hist)/hist.
    """
    both = F.col("cur").isNotNull() & F.col("hist").isNotNull()
    control = F.col("group_name") == "control"
    control = periods.groupBy("campaign_id").agg(
        (F.avg(F.when(control & both, F.col("cur"))) - F.avg(F.when(control & both, F.col("hist")))).alias("_d"),
        F.avg(F.when(control & F.col("cur").isNotNull(), F.col("cur"))).alias("_c"))
    test = periods.filter(F.col("group_name") == "test").join(per_campaign(control), "campaign_id", "left")
    change = F.col("cur") - F.col("hist")
    return test.select(
        "campaign_id", "store_id", "cur", "hist", "cur_total", "hist_total", change.alias("change"),
        F.when(both, F.try_divide(F.lit(100.0) * (change - F.col("_d")), F.col("_d"))).alias("incremental_lift"),
        F.when(F.col("cur").isNotNull(), percent_change(F.col("cur"), F.col("_c"))).alias("running_rate_lift"),
        F.when(both, percent_change(F.col("cur"), F.col("hist"))).alias("historical_lift"))


def incremental_lift(rates: DataFrame, arms: DataFrame) -> DataFrame:
    """Per test store: 100·((cur − hist) − D)/D, D the control arm's mean cur minus mean hist.

    Only stores with both periods count, in both arms. The sign flips when
    control declines, as the business definition has it.
    """
    lifts = store_lifts(store_periods(rates, arms))
    return lifts.filter(F.col("cur").isNotNull() & F.col("hist").isNotNull()).select(
        "campaign_id", "store_id", "cur", "hist", "cur_total", "hist_total", "change",
        F.col("incremental_lift").alias("lift"))


def running_rate_lift(rates: DataFrame, arms: DataFrame) -> DataFrame:
    """Per test store: 100·(cur − C)/C, C the control arm's mean campaign rate."""
    lifts = store_lifts(store_periods(rates, arms))
    return lifts.filter(F.col("cur").isNotNull()).select(
        "campaign_id", "store_id", "cur", "cur_total", F.col("running_rate_lift").alias("lift"))


def historical_lift(rates: DataFrame, arms: DataFrame) -> DataFrame:
    """Per test store with both periods: 100·(cur − hist)/hist."""
    lifts = store_lifts(store_periods(rates, arms))
    return lifts.filter(F.col("cur").isNotNull() & F.col("hist").isNotNull()).select(
        "campaign_id", "store_id", "cur", "hist", "cur_total", "hist_total", F.col("historical_lift").alias("lift"))


def lift_by_type(rates: DataFrame, arms: DataFrame, lift_types: DataFrame) -> DataFrame:
    """Each campaign's store lifts by its own lift type (campaign_id, lift_type); other types give no rows."""
    lifts = store_lifts(store_periods(rates, arms)).join(F.broadcast(lift_types), "campaign_id")
    kind = F.col("lift_type")
    both = F.col("cur").isNotNull() & F.col("hist").isNotNull()
    keep = (((kind == "incremental lift") & both) | ((kind == "running rate lift") & F.col("cur").isNotNull())
            | ((kind == "historical lift") & both))
    lift = (F.when(kind == "incremental lift", F.col("incremental_lift"))
            .when(kind == "running rate lift", F.col("running_rate_lift"))
            .when(kind == "historical lift", F.col("historical_lift")))
    return lifts.filter(keep).select("campaign_id", "store_id", "cur", lift.alias("lift"))


def lift_histogram(lifts: DataFrame, bins: int = 10) -> DataFrame:
    """Joint and marginal store counts of lift bins × campaign-rate bins per campaign."""
    rows = lifts.filter(F.col("lift").isNotNull())
    stats = rows.groupBy("campaign_id").agg(
        F.min("lift").alias("_lmin"), F.max("lift").alias("_lmax"), F.min("cur").alias("_cmin"),
        F.max("cur").alias("_cmax"), F.avg("lift").alias("mean_lift"), F.avg("cur").alias("mean_cur"))

    def bin_of(x: str, lo: str, hi: str):
        raw = F.floor(F.lit(bins) * (F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo))) + 1
        return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(F.least(F.lit(bins), raw)).cast("int")

    binned = rows.join(per_campaign(stats), "campaign_id").select(
        "campaign_id", bin_of("lift", "_lmin", "_lmax").alias("lift_bin"), bin_of("cur", "_cmin", "_cmax").alias("cur_bin"))
    counts = binned.groupingSets(
        [["campaign_id", "lift_bin", "cur_bin"], ["campaign_id", "lift_bin"], ["campaign_id", "cur_bin"],
         ["campaign_id"]],
        "campaign_id", "lift_bin", "cur_bin").agg(F.count("*").alias("stores"))
    return counts.join(per_campaign(stats.select("campaign_id", "mean_lift", "mean_cur")), "campaign_id").select(
        "campaign_id", "lift_bin", "cur_bin", "stores", "mean_lift", "mean_cur")


def lift_density(lifts: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of lift per campaign on ``points`` grid points (Scott-style bandwidth)."""
    rows = lifts.filter(F.col("lift").isNotNull())
    stats = (rows.groupBy("campaign_id")
             .agg(F.count("*").alias("_n"), F.stddev_samp("lift").alias("_s"), F.min("lift").alias("_lo"),
                  F.max("lift").alias("_hi"))
             .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    grid = (stats.withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("_start", F.col("_lo") - F.lit(3.0) * F.col("_h"))
            .withColumn("_stop", F.col("_hi") + F.lit(3.0) * F.col("_h"))
            .withColumn("x", F.col("_start") + F.col("point_no") * (F.col("_stop") - F.col("_start")) / F.lit(points - 1)))
    # One row per store and grid point: linear in stores, the grid is a fixed parameter.
    pairs = rows.select("campaign_id", "lift").join(grid.select("campaign_id", "point_no", "x", "_n", "_h"),
                                                    "campaign_id")
    # The grid is campaigns × points, a fixed multiple of the campaign table.
    kernel = F.exp(-F.pow(F.col("x") - F.col("lift"), 2) / (F.lit(2.0) * F.pow(F.col("_h"), 2)))
    return (pairs.groupBy("campaign_id", "point_no", "x", "_n", "_h").agg(F.sum(kernel).alias("_k"))
            .select("campaign_id", F.col("point_no").cast("int").alias("point_no"), "x",
                    (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")))
