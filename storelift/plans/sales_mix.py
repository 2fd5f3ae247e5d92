"""Shares of products in every report table's sales, by a recipe that reuses its named tables and values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.functions.text import trim_cell
from storelift.operators import recipes, reports
from storelift.plans.reports import DETECT_TABLES_SQL
from storelift.tables import Tables

TABLE = ["file_path", "sheet", "sheet_key", "table_no"]

SALES_MIX_RECIPE = {
    "variables": {"nothing": 0.005},
    "metadata": [
        {"id": "week", "matching": r"^Time:Week Ending \d{2}-\d{2}-\d{2}$",
         "steps": [{"function": "regex_replace", "pattern": r"^Time:Week Ending (\d{2})-(\d{2})-(\d{2})$", "replacement": r"20\3-\1-\2"},
                   {"function": "get_date", "date_format": "%Y-%m-%d"}]},
        {"id": "title", "matching": "^Time:", "steps": [{"function": "skip"}]},
    ],
    "steps": [
        {"_comment": "Only tables with one column of each of these names",
         "function": "filter_query",
         "expr": "forall(array('Store ID', 'Product', 'Dollar Sales'), name -> size(filter(header, cell -> cell = name)) = 1)"},
        {"function": "derive_column", "column_name": "product", "expression": "get(cells, int(array_position(header, 'Product')) - 1)"},
        {"function": "derive_column", "column_name": "dollars", "expression": "get(cells, int(array_position(header, 'Dollar Sales')) - 1)"},
        {"function": "strip_df", "column_names": ["product"]},
        {"function": "parse_money", "column_names": ["dollars"]},
        {"function": "filter_query", "expr": "product <> ''"},
        {"function": "aggregate", "by": [*TABLE, "product"], "values": {"sales_dollars": "sum(coalesce(dollars, 0))"}, "function_output": "products"},
        {"function": "aggregate", "df": "$products", "by": ["file_path", "sheet_key", "table_no"], "values": {"total": "sum(sales_dollars)"},
         "function_output": "totals"},
        {"function": "join_frames", "df": "$products", "other": "$totals", "on": ["file_path", "sheet_key", "table_no"]},
        {"function": "derive_column", "column_name": "share", "expression": "CASE WHEN abs(total) > $nothing THEN sales_dollars / total END"},
        {"function": "add_metadata_values"},
        {"function": "filter_and_order_columns", "columns": ["file_path", "sheet", "table_no", "week", "product", "sales_dollars", "share"]},
    ],
}


def sales_mix(grid: DataFrame, recipe: dict = SALES_MIX_RECIPE) -> DataFrame:
    """Run a recipe over the data rows (cells, header) of all tables of a report grid, with their metadata texts."""
    recipes.check_recipe(recipe)
    tables, rows = reports.detect_tables(grid)
    data = reports.table_rows(tables, rows).where("offset >= 1").select(*TABLE, "row_no", "cells", F.col("h1t").alias("header"))
    texts = tables.select("file_path", "sheet_key", "table_no", F.posexplode_outer("metadata").alias("position", "value"))
    return recipes.apply_recipe(data, recipe, texts.withColumn("value", trim_cell("value")))


def report_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of the sales of every report table."""
    return sales_mix(Tables(spark, folder).report_rows)


_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)"

REPORT_SALES_MIX_SQL = f"""
WITH found AS ({DETECT_TABLES_SQL}),
heads AS (
  SELECT f.*, list_transform(r.cells, lambda c: trim(c, {_SPACE})) AS header FROM found f
  JOIN report_rows r ON r.file_path = f.file_path AND r.sheet IS NOT DISTINCT FROM f.sheet AND r.row_no = f.start_row),
fitting AS (
  SELECT *, list_filter(list_transform(metadata, lambda m: trim(m, {_SPACE})),
                        lambda m: regexp_full_match(m, 'Time:Week Ending [0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}'))[-1] AS period FROM heads
  WHERE len(list_filter(header, lambda c: c = 'Store ID')) = 1 AND len(list_filter(header, lambda c: c = 'Product')) = 1
    AND len(list_filter(header, lambda c: c = 'Dollar Sales')) = 1),
cells AS (
  SELECT f.file_path, f.sheet, f.table_no, CAST(try_strptime(period, 'Time:Week Ending %m-%d-%y') AS DATE) AS week,
         trim(r.cells[list_position(header, 'Product')], {_SPACE}) AS product,
         TRY_CAST(trim(replace(replace(r.cells[list_position(header, 'Dollar Sales')], '$', ''), ',', ''), {_SPACE}) AS DOUBLE) AS dollars
  FROM fitting f JOIN report_rows r ON r.file_path = f.file_path AND r.sheet IS NOT DISTINCT FROM f.sheet
   AND r.row_no > f.start_row AND r.row_no <= f.end_row),
products AS (
  SELECT file_path, sheet, table_no, week, product, SUM(coalesce(dollars, 0)) AS sales_dollars FROM cells WHERE product <> '' GROUP BY ALL),
totals AS (SELECT *, SUM(sales_dollars) OVER (PARTITION BY file_path, sheet, table_no) AS total FROM products)
SELECT file_path, sheet, table_no, week, product, sales_dollars, CASE WHEN abs(total) > 0.005 THEN sales_dollars / total END AS share FROM totals"""
