"""The brand dictionary: brand, client, display name and the pattern that finds the brand in text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BRAND_SCHEMA = "brand string, client string, display_name string, brand_regex string"


def with_display_names(brands: DataFrame) -> DataFrame:
    """Default a missing display name to the brand in upper case with '_' as spaces."""
    derived = F.upper(F.regexp_replace("brand", "_", " "))
    return brands.select("brand", "client", F.coalesce("display_name", derived).alias("display_name"), "brand_regex")


def read_brand_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines brand dictionary and fill display names."""
    return with_display_names(spark.read.schema(BRAND_SCHEMA).json(path))


def write_brand_dictionary(brands: DataFrame, path: str) -> None:
    """Write the dictionary as JSON lines."""
    brands.select("brand", "client", "display_name", "brand_regex").write.mode("errorifexists").json(path)
