"""SQL over named tables: temporary views and parameterized statements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

IF_EXISTS = ("fail", "replace", "append")


def stage_table(spark: SparkSession, name: str, df: DataFrame, if_exists: str = "fail") -> DataFrame:
    """Register ``df`` under ``name``: fail, replace or append when the name is taken."""
    if if_exists not in IF_EXISTS:
        raise ValueError(f"if_exists must be one of {IF_EXISTS}")
    exists = spark.catalog.tableExists(name)
    if exists and if_exists == "fail":
        raise ValueError(f"table {name} already exists")
    if exists and if_exists == "append":
        df = spark.table(name).unionByName(df, allowMissingColumns=True)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def query_frames(spark: SparkSession, sql: str, frames: Mapping[str, DataFrame] | None = None,
                 params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a SELECT over named frames with named parameters (``:name`` markers)."""
    for name, df in (frames or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))


def run_statements(spark: SparkSession, statements: Sequence[str], params: Mapping[str, object] | None = None) -> None:
    """Run statements (such as CREATE OR REPLACE TEMP VIEW … AS SELECT …) whose results later queries see."""
    for statement in statements:
        spark.sql(statement, args=dict(params or {}))
