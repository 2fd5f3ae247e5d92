"""Store master standardization and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelift.functions.text import (standard_address, standard_banner, standard_zip, strip_text,
                                      underscore_spaces)

STORE_COLUMNS = ("store_id", "store_id_before_banner", "store_banner", "store_address", "city", "state", "zipcode",
                 "latitude", "longitude", "url")


def with_standard_ids(stores: DataFrame, id_col: str = "store_id", banner_col: str = "store_banner",
                      banners: Column | None = None) -> DataFrame:
    """Add ``_sid`` (the banner-prefixed id, null when rejected) and ``_reject``.

    The id is lower-cased and trimmed (kept as ``store_id_before_banner``);
    white space becomes '_'. An id containing its own banner is kept; one
    containing another banner of the table is rejected; any other id gets the
    banner prefixed. ``banners`` holds the standard banners that a row's id is
    checked against, where they are not those of the whole table.
    """
    banner = standard_banner(banner_col)
    before = F.lower(strip_text(id_col))
    sid = underscore_spaces(before)
    if banners is None:
        # The set of banners is a small dimension (one entry per chain).
        banners = stores.select(standard_banner(banner_col).alias("b")).agg(F.collect_set("b")).scalar()
    own = sid.contains(banner)
    other = F.exists("_banners", lambda b: (b != banner) & (b != F.lit("")) & sid.contains(b))
    return (stores
            .withColumn("_banners", banners)
            .withColumn("_banner", banner)
            .withColumn("store_id_before_banner", before)
            .withColumn("_reject", F.coalesce(~own & other, F.lit(False)))
            .withColumn("_sid", F.when(own, sid).when(~F.col("_reject"), F.concat(banner, F.lit("_"), sid)))
            .drop("_banners"))


def standardize_stores(stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standardized store rows, and the rejected rows whose id names another banner."""
    marked = with_standard_ids(stores)
    good = marked.filter(~F.col("_reject")).select(
        F.col("_sid").alias("store_id"), "store_id_before_banner", F.col("_banner").alias("store_banner"),
        standard_address("store_address").alias("store_address"), "city", "state",
        standard_zip("zipcode").alias("zipcode"), "latitude", "longitude", "url")
    rejected = marked.filter(F.col("_reject")).select(*stores.columns)
    return good, rejected


def distinct_stores(stores: DataFrame) -> DataFrame:
    """One row per standardized store id.

    Of a store's different rows, one with a ZIP and coordinates comes first, then
    the first in the order of its values.
    """
    good = standardize_stores(stores)[0]
    unplaced = F.col("latitude").isNull() | F.col("longitude").isNull()
    order = F.struct(F.col("zipcode").isNull(), unplaced, "store_banner", "zipcode", "store_address", "city", "state",
                     "latitude", "longitude", "url", "store_id_before_banner")
    return good.groupBy("store_id").agg(F.min_by(F.struct(*good.columns), order).alias("_store")).select("_store.*")


def banner_in_address(stores: DataFrame) -> DataFrame:
    """Rows whose address contains the row's own trimmed banner, ignoring case."""
    banner = F.lower(strip_text("store_banner"))
    return (stores.filter(F.col("store_address").isNotNull() & F.col("store_banner").isNotNull())
            .filter(F.lower(F.col("store_address")).contains(banner))
            .select("store_id", "store_banner", "store_address"))


def standardize_zipcodes(**sources: DataFrame) -> DataFrame:
    """Distinct raw ZIP texts per source table with their five-character form."""
    parts = [df.select(F.lit(name).alias("source"), F.col("zipcode").alias("raw_zipcode")).distinct()
             for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("zipcode", standard_zip("raw_zipcode"))
