"""What the jobs write beside the rows that they return."""

import os

from pyspark.sql import functions as F

from storelift.operators import tiers
from storelift.plans import campaigns, design, lake
from storelift.tables import Tables


def rows_of(df, *columns):
    return sorted(str(tuple(row)) for row in df.select(*columns).collect())


def test_influence_sets_are_written_by_campaign(spark, data_root, tmp_path):
    found = design.run_influence_sets(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    for campaign in {row["campaign_id"] for row in found.select("campaign_id").distinct().collect()}:
        written = spark.read.json(f"{tmp_path}/influence_sets/campaign_id={campaign}")
        assert written.count() == found.where(F.col("campaign_id") == campaign).count() > 0


def test_targeting_lists_hold_the_package(spark, data_root, tmp_path):
    package = design.run_targeting(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    columns = ("campaign_id", "group_name", "zipcode")
    stores = spark.read.parquet(f"{tmp_path}/store_zip_lists").withColumnRenamed("zipcode_expanded", "zipcode").select(*columns).distinct()
    assert rows_of(package, *columns) == rows_of(stores, *columns) != []
    lists = spark.read.csv(f"{tmp_path}/zip_lists", header=True)
    assert rows_of(lists, *columns) == rows_of(package, *columns)


def test_tier_counts_and_zip_rows(spark, tmp_path):
    """Four made-up stores: the two nearest the mean are High; a ZIP is High if one of its stores is."""
    lifts = spark.createDataFrame([(1, "a", -30.0), (1, "b", -1.0), (1, "c", 1.0), (1, "d", 30.0), (1, "e", None)], "campaign_id long, store_id string, lift double")
    written = campaigns.write_store_tiers(lifts, str(tmp_path))
    assert {r["store_id"]: r["performance"] for r in written.collect()} == {"a": "Low", "b": "High", "c": "High", "d": "Low", "e": "Low"}
    counts = spark.read.parquet(f"{tmp_path}/tier_counts")
    assert rows_of(counts, *counts.columns) == rows_of(tiers.tier_counts(written), *counts.columns) != []

    members = [(1, "test", "a", "1"), (1, "test", "b", "1"), (1, "test", "d", "2"), (1, "test", "d", None), (1, "control", "x", "3")]
    t = Tables(spark, str(tmp_path))
    spark.createDataFrame(members, "campaign_id long, group_name string, store_id string, zipcode_expanded string").write.parquet(f"{tmp_path}/arm_members.parquet")
    spark.createDataFrame([(1, "incremental lift")], "campaign_id long, lift_type string").write.parquet(f"{tmp_path}/campaigns.parquet")
    found = campaigns.write_zip_tiers(t, written, str(tmp_path))
    marks = {r["zipcode_expanded"]: r["io"] for r in found.collect()}
    assert set(marks) == {"1", "2"} and marks["1"] != marks["2"]
    stores = spark.read.parquet(f"{tmp_path}/test_store_rows").collect()
    assert {(r["store_id"], r["zipcode_expanded"], r["io"]) for r in stores} == {("a", "1", marks["1"]), ("b", "1", marks["1"]), ("d", "2", marks["2"])}


def test_profiles_write_their_counts(spark, data_root, tmp_path):
    lake.run_profiles(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    for table, counts in (("product_profile", "product_counts_by_recent"), ("store_profile", "store_counts_by_weeks"), ("store_profile", "store_counts_by_recent")):
        written = spark.read.parquet(f"{tmp_path}/{counts}")
        assert written.count() > 0
        number = next(x for x, kind in written.dtypes if kind == "bigint" and x not in ("week_count",))
        assert written.agg(F.sum(number)).first()[0] == spark.read.parquet(f"{tmp_path}/{table}").count()
