"""Date-format inference over text cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.functions.dates import spark_pattern


DATE_FORMATS = ("%Y-%m-%d", "%m/%d/%Y", "%m/%d/%Y %I:%M:%S %p", "%Y-%m-%dT%H:%M:%S.%f", "%b %d, %Y", "%Y-%b-%d",
                "%b%d,%Y", "%m-%d-%Y", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M")


def infer_format(values: DataFrame, key: str, formats: Sequence[str], max_gap_days: int | None = 7) -> DataFrame:
    """Per key, the first format that parses every value and leaves no gap above ``max_gap_days``.

    Returns (key, date_format, min_date, max_date); all null when no format fits.
    """
    listed = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(f).alias("fmt"), F.lit(spark_pattern(f)).alias("pat"))
                       for i, f in enumerate(formats)])
    distinct_values = values.select(key, "value").distinct()
    tried = distinct_values.select(key, "value", F.explode(listed).alias("f"))
    parsed = F.to_date(F.try_to_timestamp(F.col("value"), F.col("f.pat")))
    per = tried.groupBy(key, F.col("f.i").alias("i"), F.col("f.fmt").alias("fmt")).agg(
        F.bool_and(parsed.isNotNull()).alias("_all"), F.array_sort(F.collect_set(parsed)).alias("_dates"))
    gaps = F.transform(F.sequence(F.lit(2), F.greatest(F.size("_dates"), F.lit(2))),
                       lambda j: F.datediff(F.try_element_at("_dates", j), F.try_element_at("_dates", j - 1)))
    widest = F.coalesce(F.array_max(gaps), F.lit(0))
    ok = F.col("_all") if max_gap_days is None else F.col("_all") & (widest <= max_gap_days)
    chosen = (per.filter(ok).groupBy(key)
              .agg(F.min_by(F.struct("fmt", F.array_min("_dates").alias("mn"), F.array_max("_dates").alias("mx")), "i")
                   .alias("_c")))
    keys = values.select(key).distinct()
    return keys.join(chosen, key, "left").select(key, F.col("_c.fmt").alias("date_format"),
                                                 F.col("_c.mn").alias("min_date"), F.col("_c.mx").alias("max_date"))


def to_inferred_dates(df: DataFrame, column: str, keys: Sequence[str], max_gap_days: int | None = 1) -> DataFrame:
    """Parse a text column with the one format that reads all values of its table; null where none does."""
    table = F.struct(*keys)
    formats = infer_format(df.filter(F.col(column).isNotNull()).select(table.alias("_table"), F.col(column).alias("value")),
                           "_table", DATE_FORMATS, max_gap_days)
    patterns = F.create_map(*[F.lit(x) for f in DATE_FORMATS for x in (f, spark_pattern(f))])
    joined = df.withColumn("_table", table).join(formats.select("_table", "date_format"), "_table", "left")
    parsed = F.to_date(F.try_to_timestamp(F.col(column), F.try_element_at(patterns, F.col("date_format"))))
    return joined.withColumn(column, parsed).select(df.columns)
