"""Campaign sales selection, weekly rates and arm labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.functions.numeric import money, zero_if_null
from storelift.operators.common import broadcast_if_small

SALES_COLUMNS = ("store_id", "week", "product", "product_cat", "product_sub_cat", "store_division",
                 "sales_dollars", "time_frame")

# Weeks covered by one row of each recognised reporting period.
TIME_FRAME_WEEKS = {"weekly": 1.0, "monthly": 4.0, "quarterly": 13.0, "halfyearly": 26.0, "yearly": 52.0}


def campaign_periods(campaigns: DataFrame) -> DataFrame:
    """One row per campaign and period ('campaign', 'history') with its date span."""
    spans = F.array(
        F.struct(F.lit("campaign").alias("period"), F.col("campaign_start").alias("period_start"),
                 F.col("campaign_end").alias("period_end")),
        F.struct(F.lit("history").alias("period"), F.col("history_start").alias("period_start"),
                 F.col("history_end").alias("period_end")),
    )
    return (campaigns
            .select("campaign_id", "retailer", "brand", "include_products", "exclude_stores",
                    F.explode(spans).alias("p"))
            .select("campaign_id", "retailer", "brand", "include_products", "exclude_stores", "p.*"))


def campaign_sales(campaigns: DataFrame, sales: DataFrame, keep_zero: bool = False,
                   periods: tuple[str, ...] = ("campaign", "history"), by_store: bool = False, by_product: bool = False) -> DataFrame:
    """Each campaign's sales rows for its campaign and history periods.

    Rows match the campaign's chain and brand exactly and fall inside the
    period. Zero sales are dropped unless ``keep_zero``; negative and null
    sales stay. ``include_products`` (when not null) keeps only listed
    products, an empty list keeping nothing; ``exclude_stores`` drops stores.
    A row may serve several campaigns.

    With ``by_store``, there is one row for each campaign, period, store and week, with
    the sums that ``store_weekly_rate`` averages. Each store's sales are brought together
    and listed by week before they meet the campaigns, so every sale is moved and held
    once instead of once for each campaign. With ``by_product`` too, each product has sums
    of its own; sales without a product are then left out.
    """
    spans = campaign_periods(campaigns).filter(F.col("period").isin(list(periods)))
    # Campaigns that choose the same sales, but for dates and excluded stores, share the smallest of their ids.
    choice = ["retailer", "brand", "include_products"]
    spans = spans.withColumn("choice", F.min("campaign_id").over(Window.partitionBy(*choice)))
    bounds = spans.agg(F.count("*").alias("n"), F.min("period_start").alias("lo"), F.max("period_end").alias("hi"),
                       F.collect_set("retailer").alias("chains"), F.count_distinct(F.struct("campaign_id", "period")).alias("periods")).first()
    rows = sales
    if bounds["n"] and bounds["lo"] is not None:
        # Static bounds derived from the (small) campaign table reach the scan.
        rows = rows.filter(F.col("week").between(bounds["lo"], bounds["hi"]))
        if len(bounds["chains"]) <= 1000:
            rows = rows.filter(F.col("retailer").isin(bounds["chains"]))
    if not keep_zero:
        rows = rows.filter(F.col("sales_dollars").isNull() | (F.col("sales_dollars") != 0))
    choices = spans.select("choice", *choice).distinct()
    brands = choices.groupBy("retailer", "brand").agg(F.min("choice").alias("chain_brand"))
    numbered = choices.join(brands, ["retailer", "brand"])
    # The span table has two rows per campaign; the count above proves its size.
    if bounds["n"] <= 1_000_000:
        spans, choices, brands, numbered = map(F.broadcast, (spans, choices, brands, numbered))
    if by_store:
        weeks = _weeks_in_periods((_weeks_of_products if by_product else _weeks_of_choices)(rows, brands, numbered), spans)
        if bounds["n"] == bounds["periods"]:
            return weeks
        # Only a campaign that is listed more than once can give a store's week twice.
        return weeks.groupBy(*[x for x in weeks.columns if x not in ("rate", "total")]).agg(F.sum("rate").alias("rate"), F.sum("total").alias("total"))
    s, c, p = rows.alias("s"), choices.alias("c"), spans.alias("p")
    chosen = s.join(c, (F.col("s.retailer") == F.col("c.retailer")) & (F.col("s.brand") == F.col("c.brand"))
                    & (F.col("c.include_products").isNull() | F.array_contains("c.include_products", F.col("s.product"))))
    return _weeks_in_periods(chosen.select("c.choice", *[F.col(f"s.{name}") for name in SALES_COLUMNS]), spans)


def _weeks_in_periods(chosen: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows of each choice of sales, once for every campaign period that covers their week and doesn't exclude their store."""
    s, p = chosen.alias("s"), spans.alias("p")
    joined = s.join(p, (F.col("s.choice") == F.col("p.choice")) & F.col("s.week").between(F.col("p.period_start"), F.col("p.period_end")))
    keep = F.col("p.exclude_stores").isNull() | ~F.coalesce(F.array_contains("p.exclude_stores", F.col("s.store_id")), F.lit(False))
    return joined.filter(keep).select("p.campaign_id", "p.period", *[F.col(f"s.{c}") for c in chosen.columns if c != "choice"])


def _weeks_of_choices(rows: DataFrame, brands: DataFrame, choices: DataFrame) -> DataFrame:
    """Weekly rate and raw total of each store's sales of each choice: (choice, store_id, week, rate, total).

    ``brands`` numbers the chains' brands that campaigns choose from. A list holds one store's sales of a brand in one week.
    """
    sale = F.struct("product", _weekly_part().alias("rate"), money("sales_dollars").alias("total"))
    sales = rows.join(brands, ["retailer", "brand"]).select("store_id", "chain_brand", "week", sale.alias("sale")).repartition("store_id")
    weeks = sales.groupBy("store_id", "chain_brand", "week").agg(F.collect_list("sale").alias("sales"))
    listed = F.filter("sales", lambda x: F.array_contains("include_products", x["product"]))
    chosen = weeks.join(choices, "chain_brand").select(
        "choice", "store_id", "week", F.when(F.col("include_products").isNull(), F.col("sales")).otherwise(listed).alias("sales"))
    rate = F.aggregate("sales", F.lit(None).cast("double"), lambda so_far, x: F.coalesce(so_far + x["rate"], so_far, x["rate"]))
    total = F.aggregate("sales", F.lit(0).cast("decimal(28,2)"), lambda so_far, x: (so_far + x["total"]).cast("decimal(28,2)"))
    return chosen.where(F.size("sales") > 0).select("choice", "store_id", "week", rate.alias("rate"), total.alias("total"))


def _weeks_of_products(rows: DataFrame, brands: DataFrame, choices: DataFrame) -> DataFrame:
    """Weekly rate and raw total of each store's sales of each product, for each choice that has the product."""
    sales = rows.where("product IS NOT NULL").join(brands, ["retailer", "brand"]).select(
        "store_id", "chain_brand", "product", "week", _weekly_part().alias("rate"), money("sales_dollars").alias("total")).repartition("store_id")
    weeks = sales.groupBy("store_id", "chain_brand", "product", "week").agg(F.sum("rate").alias("rate"), F.sum("total").alias("total"))
    chosen = weeks.join(choices, "chain_brand").where(F.col("include_products").isNull() | F.array_contains("include_products", F.col("product")))
    return chosen.select("choice", "store_id", "product", "week", "rate", "total")


def weeks_factor(time_frame: str = "time_frame"):
    """Weeks per row for recognised time frames, null otherwise."""
    pairs = []
    for name, weeks in TIME_FRAME_WEEKS.items():
        pairs += [F.lit(name), F.lit(weeks)]
    return F.element_at(F.create_map(*pairs), F.col(time_frame))


def _weekly_part():
    """A row's sales per week; null if its time frame is not recognised."""
    factor = weeks_factor()
    return F.when(factor.isNotNull(), zero_if_null("sales_dollars") / factor)


def store_weekly_rate(rows: DataFrame, keys: tuple[str, ...] = ("campaign_id", "period", "store_id"), by_week: bool = False) -> DataFrame:
    """Average weekly sales rate and raw total per store.

    Rows of a recognised time frame are converted to a weekly rate, summed per
    week, and averaged over the weeks having such rows; other rows only count
    in the raw ``total_sales``. A store without recognised rows has no row.
    With ``by_week``, the rows are the sums per week that ``campaign_sales`` gives by store.
    """
    weekly = rows if by_week else rows.groupBy(*keys, "week").agg(
        F.sum(_weekly_part()).alias("rate"), F.sum(money("sales_dollars")).alias("total"))
    return (weekly.groupBy(*keys)
            .agg(F.avg("rate").alias("avg_sales"), F.sum("total").cast("double").alias("total_sales"),
                 F.count("rate").alias("_weeks"))
            .filter(F.col("_weeks") > 0)
            .drop("_weeks"))


def store_arms(arm_members: DataFrame) -> DataFrame:
    """One arm per (campaign, store): control if the store has any control row, else test."""
    return (arm_members.groupBy("campaign_id", "store_id")
            .agg(F.bool_or(F.col("group_name") == "control").alias("_ctl"))
            .select("campaign_id", "store_id",
                    F.when(F.col("_ctl"), F.lit("control")).otherwise(F.lit("test")).alias("group_name")))


def label_groups(rows: DataFrame, arms: DataFrame) -> DataFrame:
    """Label sales rows with their store's arm; unassigned stores are 'not reported'."""
    return (rows.join(arms, ["campaign_id", "store_id"], "left")
            .withColumn("group_name", F.coalesce(F.col("group_name"), F.lit("not reported"))))


def recently_active_stores(history_rows: DataFrame, n_weeks: int = 13) -> DataFrame:
    """Stores with rows in exactly ``n_weeks`` distinct weeks after (latest week − 7·n days)."""
    latest = history_rows.groupBy("campaign_id").agg(F.max("week").alias("_latest"))
    per_store = (history_rows.join(broadcast_if_small(latest), "campaign_id")
                 .groupBy("campaign_id", "store_id")
                 .agg(F.count("*").alias("row_count"),
                      F.countDistinct(F.when(F.col("week") > F.date_sub("_latest", 7 * n_weeks), F.col("week")))
                      .alias("_recent_weeks")))
    return per_store.filter(F.col("_recent_weeks") == n_weeks).select("campaign_id", "store_id", "row_count")


def filter_by_quantile(rates: DataFrame, p: float = 0.75, keep_above: bool = True,
                       by: str = "campaign_id", value: str = "avg_sales") -> DataFrame:
    """Keep rows whose value reaches (or, with keep_above False, stays below) the group's p-quantile.

    The cut interpolates linearly between order statistics.
    """
    cuts = rates.groupBy(by).agg(F.percentile(value, p).alias("cut"))
    joined = rates.join(cuts, by)
    cond = F.col(value) >= F.col("cut") if keep_above else F.col(value) < F.col("cut")
    return joined.filter(cond)


def sample_stores(sales: DataFrame, n: int = 100, seed: int = 123, by: str = "retailer") -> DataFrame:
    """All rows of exactly min(n, stores) seeded-random stores per chain.

    The choice ranks each chain's distinct store ids by a seeded hash, so it
    depends only on the seed and the set of ids.
    """
    stores = sales.select(by, "store_id").distinct()
    ranked = stores.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64(F.lit(seed), "store_id"), "store_id")))
    chosen = ranked.filter(F.col("_rank") <= n).select(by, "store_id")
    return sales.join(chosen, [by, "store_id"], "left_semi")
