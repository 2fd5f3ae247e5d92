"""Running aggregates along row numbers without one task per file.

Rows are cut into fixed-size chunks of row numbers. Chunk totals are
combined in a small window over chunks, and each row adds its running value
inside its own chunk, so no window partition ever holds more than one chunk
of rows even when a single file carries a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 8192


def _running(df: DataFrame, keys: list[str], order: str, value, out: str, agg, combine,
             chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows))).withColumn("_v", value)
    totals = chunked.groupBy(*keys, "_chunk").agg(agg("_v").alias("_ct"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", agg("_ct").over(before)).drop("_ct")
    within = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    return (chunked.withColumn("_in", agg("_v").over(within))
            .join(offsets, [*keys, "_chunk"])
            .withColumn(out, combine(F.col("_off"), F.col("_in")))
            .drop("_chunk", "_in", "_off", "_v"))


def running_sum(df: DataFrame, keys: list[str], order: str, value, out: str,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Inclusive running sum of ``value`` along ``order`` within ``keys``."""
    return _running(df, keys, order, value, out, F.sum,
                    lambda off, cur: F.coalesce(off, F.lit(0)) + cur, chunk_rows)


def running_max(df: DataFrame, keys: list[str], order: str, value, out: str,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Inclusive running maximum (nulls ignored) of ``value`` along ``order`` within ``keys``."""
    return _running(df, keys, order, value, out, F.max, lambda off, cur: F.greatest(off, cur), chunk_rows)
