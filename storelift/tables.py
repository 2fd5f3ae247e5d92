"""Names and loaders of the project's tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "pos_weekly",
    "late_deliveries",
    "report_rows",
    "store_list",
    "zip_points",
    "zip_denylist",
    "brand_rules",
    "campaigns",
    "planned_campaigns",
    "arm_members",
    "counter_lines",
    "geocode_hits",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).pos_weekly`` reads on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
