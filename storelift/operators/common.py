"""Small shared pieces of plan building."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension is shipped whole to every task.
BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether a bounded row count proves that a side is small enough to ship to every task."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only after a bounded row count proves the side is small.

    A larger side is returned as it is, so the join falls back to a shuffle
    (and AQE may still broadcast it from runtime statistics).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def with_sheet_key(df: DataFrame) -> DataFrame:
    """Add ``sheet_key``: the sheet name, '' for CSV files, usable as an equi-join key."""
    return df.withColumn("sheet_key", F.coalesce(F.col("sheet"), F.lit("")))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input with fewer partitions than the cluster's parallelism.

    Small inputs (one Parquet row group) otherwise run every row-local step
    in one task; inputs already split widely are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df


def per_campaign(df: DataFrame) -> DataFrame:
    """Broadcast hint for an aggregate with one row per campaign (bounded by the campaign table)."""
    return F.broadcast(df)
