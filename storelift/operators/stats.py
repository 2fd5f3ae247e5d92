"""Sales statistics: averaging strategies, totals, fills and distinct counts.

Null sales count as 0 in sums and repeated rows count each time; sums are
exact decimals converted to double at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.functions.numeric import money


def _total(value: str = "sales_dollars"):
    return F.sum(money(value)).cast("double")


def average_sales(sales: DataFrame, key: str = "store_id", week: str = "week",
                  value: str = "sales_dollars") -> DataFrame:
    """Total ÷ number of distinct weeks in which the key appears (any row counts as appearing)."""
    per_week = (sales.filter(F.col(key).isNotNull())
                .groupBy(key, week).agg(F.sum(money(value)).alias("_w")))
    return (per_week.groupBy(key)
            .agg(F.sum("_w").cast("double").alias("total_sales"), F.count("*").alias("weeks"))
            .withColumn("avg_sales", F.col("total_sales") / F.col("weeks")))


def average_sales_all_weeks(sales: DataFrame, key: str = "product", week: str = "week",
                            value: str = "sales_dollars") -> DataFrame:
    """Total ÷ distinct weeks observed anywhere in the table, so silent weeks count as zero."""
    weeks = sales.select(F.countDistinct(week)).scalar()
    totals = sales.filter(F.col(key).isNotNull()).groupBy(key).agg(_total(value).alias("total_sales"))
    return totals.withColumn("avg_sales", F.col("total_sales") / weeks)


def weeks_from(sales: DataFrame, week: str = "week") -> DataFrame:
    """Each distinct table week with the number of distinct table weeks on or after it."""
    distinct_weeks = sales.select(week).distinct()
    # The distinct-week list is bounded by the calendar, so one ordered window is cheap.
    return distinct_weeks.withColumn("weeks", F.count("*").over(Window.orderBy(F.col(week).desc())))


def average_sales_since_launch(sales: DataFrame, key: str = "product", week: str = "week",
                               value: str = "sales_dollars") -> DataFrame:
    """Total ÷ observed table weeks on or after the key's first week."""
    per_key = (sales.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(F.min(week).alias("first_week"), _total(value).alias("_total")))
    counts = weeks_from(sales, week).withColumnRenamed(week, "first_week")
    return (per_key.join(F.broadcast(counts), "first_week")
            .select(key, "first_week", "weeks", (F.col("_total") / F.col("weeks")).alias("avg_sales")))


def fill_missing_weeks(sales: DataFrame, key: str = "store_id", week: str = "week",
                       value: str = "sales_dollars") -> DataFrame:
    """Original rows (reduced to key, week, value) plus a zero row for every table week a key lacks."""
    all_weeks = sales.select(F.array_sort(F.collect_set(week))).scalar()
    per_key = sales.groupBy(key).agg(F.collect_set(week).alias("_seen"))
    filled = (per_key.select(key, F.explode(F.array_except(all_weeks, F.col("_seen"))).alias(week))
              .select(key, week, F.lit(0.0).alias(value), F.lit(True).alias("filled")))
    original = sales.select(key, week, F.col(value).cast("double").alias(value), F.lit(False).alias("filled"))
    return original.unionByName(filled)


def total_sales(sales: DataFrame, key: str = "product", value: str = "sales_dollars") -> DataFrame:
    """Sum per key, with the unweighted mean of the totals repeated on each row."""
    totals = sales.filter(F.col(key).isNotNull()).groupBy(key).agg(_total(value).alias("total_sales"))
    mean = totals.select(F.avg("total_sales")).scalar()
    return totals.withColumn("mean_total", mean)


def average_population(rows: DataFrame, key: str = "store_id", by: str = "campaign_id",
                       value: str = "population_count") -> DataFrame:
    """Mean population per key, and the unweighted mean across keys of the same ``by`` group."""
    per_key = rows.groupBy(by, key).agg(F.avg(F.col(value).cast("double")).alias("avg_population"))
    across = per_key.groupBy(by).agg(F.avg("avg_population").alias("mean_across_stores"))
    return per_key.join(across, by)


def distinct_counts(sales: DataFrame, by: str = "retailer",
                    columns: tuple[str, ...] = ("store_id", "product", "week")) -> DataFrame:
    """Per group, one row per column with its number of distinct non-null values."""
    wide = sales.groupBy(by).agg(*[F.countDistinct(c).alias(c) for c in columns])
    return wide.unpivot([by], list(columns), "column_name", "distinct_count")


def date_range(sales: DataFrame, by: tuple[str, ...] = ("retailer", "brand"), week: str = "week") -> DataFrame:
    """First and last week per group."""
    return sales.groupBy(*by).agg(F.min(week).alias("first_week"), F.max(week).alias("last_week"))
