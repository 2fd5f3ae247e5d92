"""Recipe steps on small tables with results worked out by hand, and the default recipes on report grids."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelift.functions.dates import format_date, parse_date
from storelift.operators import columns, recipes
from storelift.plans import landing

KEYS = "file_path string, sheet_key string, table_no int"


def test_two_digit_years_and_formats(spark):
    df = spark.createDataFrame([("1/2/68",), ("1/2/69",), ("12/31/99",), ("x",)], "t string")
    parsed = [r[0] for r in df.select(parse_date("t", "%m/%d/%y")).collect()]
    assert parsed == [dt.date(2068, 1, 2), dt.date(1969, 1, 2), dt.date(1999, 12, 31), None]
    day = spark.createDataFrame([(dt.date(2024, 3, 9),)], "d date")
    assert day.select(format_date("d", "%m/%d/%Y"), format_date("d", "%b %d, %y")).first()[:] == ("03/09/2024", "Mar 09, 24")


def test_packed_headers_become_rows(spark):
    df = spark.createDataFrame([("soup", "5", "2", "7"), ("broth", None, "1", "")],
                               "Product string, `Dollars 4 Weeks Ending May 4` string, `Units 4 Weeks Ending May 4` string, "
                               "`Dollars 4 Weeks Ending Jun 1` string")
    recipe = {"steps": [
        {"function": "convert_to_multi_header", "regex_to_split": "4 Weeks Ending"},
        {"function": "transpose", "fixed_columns": ["Product|Product"], "headers_to_transpose": [1], "transposed_header_names": ["period"]},
        {"function": "rename_headers", "rename": {"Product|Product": "product"}}]}
    out = recipes.apply_recipe(df, recipe)
    assert out.columns == ["product", "period", "Dollars", "Units"]
    assert {tuple(r) for r in out.collect()} == {("soup", "May 4", "5", "2"), ("soup", "Jun 1", "7", None),
                                                 ("broth", "May 4", None, "1"), ("broth", "Jun 1", "", None)}
    with pytest.raises(ValueError):
        columns.split_headers(df.toDF("a", "b-c", "d-e-f", "g"), "-")


def test_metadata_steps(spark):
    table = spark.createDataFrame([("f", "", 0, "2/3/2024", "x"), ("f", "", 0, "2/4/2024", "y")], KEYS + ", day string, item string")
    cells = spark.createDataFrame([("f", "", 0, "year", "2024")], KEYS + ", meta_id string, value string")
    recipe = {
        "metadata": [{"id": "first", "from": "year", "steps": [
            {"function": "get_first_day_date", "month": "feb", "day": "sun"}, {"function": "add_weeks", "no_of_weeks": 2},
            {"function": "add_days", "days": -1}, {"function": "add_column", "column_name": "week"}]}],
        "steps": [
            {"function": "find_date_format_df", "date_col": "day"},
            {"function": "execute_sql", "sql": "CREATE OR REPLACE TEMP VIEW recipe_items AS SELECT item FROM df"},
            {"function": "add_dataframe_to_db", "table_name": "recipe_days"},
            {"function": "add_metadata_values", "metadata_columns": ["week"]},
            {"function": "filter_and_order_columns", "columns": ["item", "day", "week"]}]}
    out = {tuple(r) for r in recipes.apply_recipe(table, recipe, cells).collect()}
    assert out == {("x", dt.date(2024, 2, 3), dt.date(2024, 2, 17)), ("y", dt.date(2024, 2, 4), dt.date(2024, 2, 17))}
    assert spark.table("recipe_items").count() == spark.table("recipe_days").count() == 2


def test_default_recipes_read_every_layout(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    recipe = landing.apply_recipe(spark, folder).drop("store_banner")
    # The ingest job reads the same grids by a plan of its own; it keeps rows without a product.
    ingested = landing.ingest_reports(spark, folder).filter("product <> '' AND store_id IS NOT NULL").select(recipe.columns)
    recipe = recipe.filter(F.col("store_id").isNotNull()).cache()
    assert recipe.filter("zipcode IS NULL").count() > 0
    assert recipe.exceptAll(ingested).count() == ingested.exceptAll(recipe).count() == 0


SALES = "file_path string, sheet_key string, table_no int, item string, sales double"


@pytest.mark.parametrize("step", [
    {"function": "no such step"}, {"function": "filter_query", "expr": "true", "colour": 1}, {"function": "filter_query"},
    {"function": "join_frames", "other": "$later", "on": ["a"]}, {"function": "derive_column", "column_name": "a", "expression": "$b + 1"},
    ])
def test_unknown_names_are_rejected_before_reading(step):
    later = {"function": "strip_df", "column_names": ["a"], "function_output": "later"}
    with pytest.raises(KeyError):
        recipes.apply_recipe(None, {"steps": [step, later]})
    with pytest.raises(KeyError):
        recipes.check_recipe({"metadata": [{"id": "a", "from": "a", "steps": [{"function": "add_days", "days": "$week"}]}]})
