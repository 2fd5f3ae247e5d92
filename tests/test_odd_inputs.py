"""Inputs that the sample data sets do not hold; all rows are made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from storelift.functions.text import bad_money, parse_money
from storelift.operators import geo, stores


def test_only_plain_decimals_are_money(spark):
    cases = {"$1,234.50": 1234.5, "-$3.20": -3.2, ".5": 0.5, "7.": 7.0, "12d": None, "NaN": None, "1e3": None, "Infinity": None, "": None, None: None}
    table = spark.createDataFrame([(text,) for text in cases], "text string")
    rows = table.select("text", parse_money("text").alias("money"), bad_money("text").alias("bad")).collect()
    assert {row["text"]: row["money"] for row in rows} == cases
    assert {row["text"] for row in rows if row["bad"]} == {"12d", "NaN", "1e3", "Infinity"}


def test_one_row_per_store_however_its_id_was_written(spark):
    schema = "store_id string, store_banner string, store_address string, city string, state string, zipcode string, latitude double, longitude double, url string"
    rows = [("Corner Shop 7", "Corner Shop", "1 Elm Row", "Dunmere", "QT", "00417", 10.0, 20.0, None),
            ("7", "Corner Shop", "1 Elm Row", "Dunmere", "QT", "00417", 10.0, 20.0, None),
            (" 7 ", "corner shop", None, "Dunmere", "QT", None, None, None, None)]
    found = stores.distinct_stores(spark.createDataFrame(rows, schema)).collect()
    assert [(row["store_id"], row["zipcode"], row["latitude"]) for row in found] == [("corner_shop_7", "00417", 10.0)]


@pytest.mark.parametrize("radius", [0, 1, 5, 7, 11, 12])
def test_pairs_across_the_date_line_match_all_pairs(spark, radius):
    places = [(i, -0.3 + 0.06 * (i % 11), (179.7 + 0.05 * i + 180) % 360 - 180) for i in range(13)]
    left = spark.createDataFrame(places, "a int, latitude double, longitude double")
    right = spark.createDataFrame(places, "b int, z_latitude double, z_longitude double")
    distance = geo.cosine_miles(F.col("latitude"), F.col("longitude"), F.col("z_latitude"), F.col("z_longitude"))
    expected = {(r["a"], r["b"]) for r in left.crossJoin(right).where(distance <= radius).collect()}
    found = [(r["a"], r["b"]) for r in geo.pairs_within(left, right, float(radius)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
