"""Store tiering around the mean lift, without an iterative search.

The business rule widens a band k·σ around the mean, k = 0.10, 0.11, …,
until a share of stores lies strictly inside. A store at z = |x − m|/σ is
inside from step b = max(0, floor((z − 0.10)/0.01) + 1) on, so counting
stores per step and taking the first step whose running share reaches the
limit gives the same band in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.operators.common import per_campaign

K_START = 0.10
K_STEP = 0.01
# Values within 1e-9·σ of a band edge may fall either way; this nudge settles them the same way
# whatever the last bits of the mean and deviation are.
EDGE_NUDGE = 1e-7


def _first_step(z):
    return F.greatest(F.lit(0), (F.floor((z - F.lit(K_START)) / F.lit(K_STEP) + F.lit(EDGE_NUDGE)) + 1).cast("int"))


def _k(step):
    return F.lit(K_START) + F.lit(K_STEP) * step


def _cut_steps(steps: DataFrame, keys: list[str], limit_col: str, total_col: str) -> DataFrame:
    """Smallest step per keys at which the running count reaches limit × total."""
    hist = steps.groupBy(*keys, "_step", limit_col, total_col).agg(F.count("*").alias("_cnt"))
    running = hist.withColumn("_cum", F.sum("_cnt").over(
        Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (running.filter(F.col("_cum") >= F.col(limit_col) * F.col(total_col))
            .groupBy(*keys).agg(F.min("_step").alias("_cut")))


def tier_stores(lifts: DataFrame, lower_limit: float = 0.5, upper_limit: float = 0.5,
                by: str = "campaign_id", value: str = "lift") -> DataFrame:
    """'High' near the mean, 'Low' outside: each side's band widens until its limit is reached.

    Lower side: values below the mean, band value > m − kσ. Upper side: values
    at or above the mean, band value < m + kσ. Null values are 'Low'; σ = 0
    makes every non-null value 'High'.
    """
    if not (0 < lower_limit <= 1 and 0 < upper_limit <= 1):
        raise ValueError("limits must lie in (0, 1]")
    v = F.col(value)
    stats = lifts.filter(v.isNotNull()).groupBy(by).agg(F.avg(value).alias("_m"), F.stddev_pop(value).alias("_sd"))
    base = lifts.join(per_campaign(stats), by, "left").withColumn("_side", F.when(v < F.col("_m"), "lower").otherwise("upper"))
    steps = (base.filter(v.isNotNull() & (F.col("_sd") > 0))
             .withColumn("_step", _first_step(F.abs(v - F.col("_m")) / F.col("_sd")))
             .withColumn("_limit", F.when(F.col("_side") == "lower", F.lit(lower_limit)).otherwise(F.lit(upper_limit))))
    side_n = steps.groupBy(by, "_side").agg(F.count("*").alias("_side_n"))
    steps = steps.join(side_n, [by, "_side"])
    cuts = _cut_steps(steps, [by, "_side"], "_limit", "_side_n")
    edges = cuts.groupBy(by).agg(F.max(F.when(F.col("_side") == "lower", F.col("_cut"))).alias("_cut_lo"),
                                 F.max(F.when(F.col("_side") == "upper", F.col("_cut"))).alias("_cut_hi"))
    out = base.join(per_campaign(edges), by, "left")
    step = _first_step(F.abs(v - F.col("_m")) / F.col("_sd"))
    own_cut = F.when(F.col("_side") == "lower", F.col("_cut_lo")).otherwise(F.col("_cut_hi"))
    high = F.when(v.isNull(), F.lit(False)).when(F.col("_sd") == 0, F.lit(True)).otherwise(
        F.coalesce(step <= own_cut, F.lit(False)))
    positive_sd = F.col("_sd") > 0
    return out.select(
        *[c for c in lifts.columns],
        F.when(high, "High").otherwise("Low").alias("performance"),
        F.when(positive_sd, F.col("_m") - _k(F.col("_cut_lo")) * F.col("_sd")).alias("lower_edge"),
        F.when(positive_sd, F.col("_m") + _k(F.col("_cut_hi")) * F.col("_sd")).alias("upper_edge"),
    )


def tier_stores_symmetric(lifts: DataFrame, threshold: float = 0.5, by: str = "campaign_id",
                          value: str = "lift") -> DataFrame:
    """Legacy rule: one half-width for both sides, widened until ``threshold`` of stores lie inside."""
    v = F.col(value)
    stats = lifts.filter(v.isNotNull()).groupBy(by).agg(
        F.avg(value).alias("_m"), F.stddev_pop(value).alias("_sd"), F.count("*").alias("_n"))
    base = lifts.join(per_campaign(stats), by, "left")
    steps = (base.filter(v.isNotNull() & (F.col("_sd") > 0))
             .withColumn("_step", _first_step(F.abs(v - F.col("_m")) / F.col("_sd")))
             .withColumn("_limit", F.lit(threshold)))
    cuts = _cut_steps(steps, [by], "_limit", "_n")
    out = base.join(per_campaign(cuts), by, "left")
    step = _first_step(F.abs(v - F.col("_m")) / F.col("_sd"))
    high = F.when(v.isNull(), F.lit(False)).when(F.col("_sd") == 0, F.lit(True)).otherwise(
        F.coalesce(step <= F.col("_cut"), F.lit(False)))
    return out.select(
        *lifts.columns, F.when(high, "High").otherwise("Low").alias("performance"),
        F.when(F.col("_sd") > 0, _k(F.col("_cut")) * F.col("_sd")).when(F.col("_sd") == 0, F.lit(0.0))
        .alias("half_width"))


def min_max_scale(df: DataFrame, column: str, by: str = "campaign_id", output: str | None = None) -> DataFrame:
    """(x − min)/(max − min) per group; null when max = min."""
    output = output or f"{column}_scaled"
    stats = df.groupBy(by).agg(F.min(column).alias("_mn"), F.max(column).alias("_mx"))
    return (df.join(stats, by, "left")
            .withColumn(output, F.when(F.col("_mx") != F.col("_mn"),
                                       (F.col(column) - F.col("_mn")) / (F.col("_mx") - F.col("_mn"))))
            .drop("_mn", "_mx"))


def tier_stores_2d(lifts: DataFrame, threshold: float = 0.5, by: str = "campaign_id") -> DataFrame:
    """Legacy rule on scaled lift and campaign rate: 'High' inside the same-width band on both."""
    rows = lifts.filter(F.col("lift").isNotNull())
    scaled = min_max_scale(min_max_scale(rows, "lift", by), "cur", by)
    stats = scaled.groupBy(by).agg(
        F.avg("lift_scaled").alias("_m1"), F.stddev_pop("lift_scaled").alias("_s1"),
        F.avg("cur_scaled").alias("_m2"), F.stddev_pop("cur_scaled").alias("_s2"), F.count("*").alias("_n"),
        F.count("lift_scaled").alias("_n1"), F.count("cur_scaled").alias("_n2"))
    base = scaled.join(stats, by)
    usable = (F.col("_n1") == F.col("_n")) & (F.col("_n2") == F.col("_n")) & (F.col("_s1") > 0) & (F.col("_s2") > 0)
    z = F.greatest(F.abs(F.col("lift_scaled") - F.col("_m1")) / F.col("_s1"),
                   F.abs(F.col("cur_scaled") - F.col("_m2")) / F.col("_s2"))
    steps = base.filter(usable).withColumn("_step", _first_step(z)).withColumn("_limit", F.lit(threshold))
    cuts = _cut_steps(steps, [by], "_limit", "_n")
    out = base.join(cuts, by, "left")
    high = F.coalesce(usable & (_first_step(z) <= F.col("_cut")), F.lit(False))
    return out.select(by, "store_id", "lift_scaled", "cur_scaled", F.when(high, "High").otherwise("Low")
                      .alias("performance"))


def tier_zips(test_rows: DataFrame, store_tiers: DataFrame) -> DataFrame:
    """A ZIP is 'High' when any test store targeting it is 'High'; otherwise 'Low'.

    ``test_rows`` are (campaign_id, store_id, zipcode_expanded) rows of the test arm.
    """
    rows = (test_rows.filter(F.col("zipcode_expanded").isNotNull())
            .join(store_tiers.select("campaign_id", "store_id", "performance"), ["campaign_id", "store_id"], "left"))
    return rows.groupBy("campaign_id", "zipcode_expanded").agg(
        F.when(F.bool_or(F.col("performance") == "High"), "High").otherwise("Low").alias("io"),
        F.countDistinct("store_id").alias("stores"))


def tier_counts(tiers: DataFrame, by: str = "campaign_id") -> DataFrame:
    """Stores and percentage share per tier."""
    counts = tiers.groupBy(by, "performance").agg(F.count("*").alias("stores"))
    totals = counts.groupBy(by).agg(F.sum("stores").alias("_total"))
    return counts.join(totals, by).select(by, "performance", "stores",
                                          (F.lit(100.0) * F.col("stores") / F.col("_total")).alias("percent"))
