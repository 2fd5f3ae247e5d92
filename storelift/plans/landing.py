"""Landing ingested report rows in the sales lake, once per file, and running report recipes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storelift.operators import identity, recipes, reports
from storelift.operators.common import with_sheet_key
from storelift.session import ensure_checkpoint_dir, scratch_dir
from storelift.tables import Tables

# Texts keep their white space, and doubled quotes stand for one.
LAKE_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
MANIFEST_SCHEMA = "file_path string, file_key string, partition_path string, status string, row_count bigint"


def _landed_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{lake_dir}/_manifest").filter(F.col("status") == "landed").select(
            "file_key").distinct()
    except AnalysisException:
        return spark.createDataFrame([], "file_key string")


def move_into_place(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move each file (URI, path) to its place in one step, which replaces an earlier file there."""
    files = spark._jvm.org.apache.hadoop.fs
    context = files.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(getattr(files, "Options$Rename"), 1)
    overwrite[0] = getattr(files, "Options$Rename").OVERWRITE
    for source, target in moves:
        place = files.Path(target)
        context.mkdir(place.getParent(), files.permission.FsPermission.getDirDefault(), True)
        context.rename(files.Path(spark._jvm.java.net.URI.create(source)), place, overwrite)


def land_reports(spark: SparkSession, rows: DataFrame, ident: DataFrame, lake_dir: str,
                 replace: bool = False) -> DataFrame:
    """Write the rows of each report as one compressed CSV file and return the landing manifest.

    The file is ``lake_dir``/data/partition_path/file_key, as ``load_sales_files`` reads it.

    A file is 'failed' when its identity or ingest failed, 'skipped' when its
    key was landed before (unless ``replace``) or another file of this run has
    the same key, else 'landed'. Files are written aside first and then moved into
    place one by one, each replacing only itself, and the manifest is appended last.
    So a run that stops half-way lands each file exactly once when restarted.
    """
    ensure_checkpoint_dir(spark)
    keys = identity.canonical_paths(ident)
    counts = rows.groupBy("file_path").agg(F.count("*").alias("_rows"))
    files = (ident.select("file_path", "client", "brand", "chain", "start_date", "error")
             .join(keys.select("file_path", "file_key", "partition_path"), "file_path", "left")
             .join(counts, "file_path", "left"))
    failed = F.col("error").isNotNull() | F.col("_rows").isNull()
    # Only files that can land compete for their key.
    first_of_key = files.filter(F.col("file_key").isNotNull() & ~failed).groupBy("file_key").agg(
        F.min("file_path").alias("_first"))
    landed_before = _landed_keys(spark, lake_dir).withColumn("_before", F.lit(True))
    files = files.join(first_of_key, "file_key", "left").join(landed_before, "file_key", "left")
    skipped = (F.col("file_path") != F.col("_first")) | (F.coalesce(F.col("_before"), F.lit(False)) & F.lit(not replace))
    status = F.when(failed, "failed").when(skipped, "skipped").otherwise("landed")
    # Decide every status before writing, so the write cannot change the decision.
    plan = files.withColumn("status", status).checkpoint()
    to_land = plan.filter(F.col("status") == "landed").select("file_path", "file_key", "partition_path", "client", "brand", "chain")
    staged = scratch_dir(spark, "landing")
    data = rows.join(to_land.drop("partition_path"), "file_path").repartition("file_key")
    data.write.mode("append").partitionBy("file_key").options(**LAKE_CSV).csv(staged, header=True, compression="bzip2")
    if not to_land.isEmpty():
        written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(staged).select("_metadata.file_path")
        keys_by_folder = to_land.select(F.concat_ws("/", F.lit(lake_dir.rstrip("/")), F.lit("data"), "partition_path", "file_key").alias("target"),
                                        F.col("file_key").alias("staged_key"))
        key = F.url_decode(F.url_decode(F.regexp_extract("file_path", "/file_key=([^/]*)/[^/]*$", 1)))
        moves = written.join(keys_by_folder, key == F.col("staged_key")).select("file_path", "target").collect()
        move_into_place(spark, [tuple(move) for move in moves])
    manifest = plan.select("file_path", "file_key", "partition_path", "status",
                           F.when(F.col("status") == "landed", F.col("_rows")).otherwise(F.lit(0)).cast("long")
                           .alias("row_count"))
    manifest.write.mode("append").parquet(f"{lake_dir}/_manifest")
    return manifest


def run_ingest(spark: SparkSession, folder: str, lake_dir: str, replace: bool = False) -> tuple[DataFrame, DataFrame]:
    """Ingest every report grid of a data folder and land it in the lake at ``lake_dir``.

    Rejected rows and files without an identity are set aside below ``lake_dir``.
    Returns the ingested rows and the landing manifest.
    """
    t = Tables(spark, folder)
    tables, rows = reports.detect_tables(t.report_rows)
    good, rejected = reports.ingest(tables, rows)
    run = F.lit(uuid.uuid4().hex).alias("run_id")
    rejected.select("*", run).write.mode("append").parquet(f"{lake_dir}/_rejected_rows")
    ident = identity.identify_files(tables, rows, t.brand_rules)
    ident.filter(F.col("error").isNotNull()).select("*", run).write.mode("append").parquet(
        f"{lake_dir}/_quarantined_files")
    good = good.checkpoint()
    return good, land_reports(spark, good, ident, lake_dir, replace)


def land_sales_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Land every report file of a data folder into a fresh lake and return the manifest."""
    return run_ingest(spark, folder, scratch_dir(spark, "sales-lake"))[1]


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy store-week-product sales rows from every report layout, landed in a fresh lake."""
    return run_ingest(spark, folder, scratch_dir(spark, "sales-lake"))[0]


OUTPUT_COLUMNS = ["file_path", "sheet", "row_no", "store_id", "store_banner", "week", "product", "sales_dollars",
                  "sales_units", "zipcode"]
CLEANING_STEPS = [
    {"function": "standardize_dataframe"},
    {"function": "strip_df", "column_names": ["product"]},
    {"_comment": "Some reports write N/A for missing units", "function": "change_datatype", "dtype": {"sales_units": "double"}, "strict": False},
    {"function": "filter_query", "expr": "product IS NOT NULL AND product <> ''"},
    {"function": "filter_and_order_columns", "columns": OUTPUT_COLUMNS},
]

# Stacked weekly reports: the week comes from the period cell above each table.
STACKED_HEADER = ("Store ID", "Banner", "Store Address", "Zip", "Product", "Dollar Sales", "Unit Sales")
STACKED_CELLS = [("period", -1, 0)]
STACKED_RECIPE = {
    "metadata": [
        {"id": "week", "from": "period",
         "steps": [{"function": "regex_replace", "pattern": r"^Time:Week Ending (\d{2})-(\d{2})-(\d{2})\s*$",
                    "replacement": r"20\3-\1-\2"},
                   {"function": "get_date", "date_format": "%Y-%m-%d"}]},
    ],
    "steps": CLEANING_STEPS,
}

# Wide reports, unpivoted to a row for each store: the banner comes from the first cell above the table.
WIDE_CELLS = [("retailer", -4, 0)]
WIDE_RECIPE = {
    "metadata": [
        {"id": "banner", "from": "retailer",
         "steps": [{"function": "regex_replace", "pattern": r"^\s*Retailer:\s*", "replacement": ""}]},
    ],
    "steps": [
        {"function": "regex_replace_df", "column_name": "store_label", "pattern": r"^\s*Store\s+", "replacement": ""},
        {"function": "rename_headers", "rename": {"store_label": "store_id"}},
        {"function": "strip_df", "column_names": ["week_text"]},
        {"function": "convert_column_to_date", "column_name": "week_text", "date_format": "%m/%d/%Y", "new_column_name": "week"},
        *CLEANING_STEPS,
    ],
}


def apply_recipe(spark: SparkSession, folder: str, stacked_recipe: dict = STACKED_RECIPE, wide_recipe: dict = WIDE_RECIPE) -> DataFrame:
    """Run the recipe of its layout over every report table of a data folder."""
    tables, rows = reports.detect_tables(Tables(spark, folder).report_rows)

    def cells(layout: str, places: list[tuple[str, int, int]]) -> DataFrame:
        return with_sheet_key(reports.metadata_cells(tables.filter(F.col("layout") == layout), rows, [], places)).drop("sheet")

    stacked = reports.region_frame(tables.filter(F.col("layout") == "stacked"), rows, list(STACKED_HEADER))
    wide = reports.unpivot_wide(tables, rows).drop("_block", "metadata").withColumn("zipcode", F.lit(None).cast("string"))
    return recipes.apply_recipe(stacked, stacked_recipe, cells("stacked", STACKED_CELLS)).unionByName(
        recipes.apply_recipe(wide, wide_recipe, cells("wide", WIDE_CELLS)))


# Reports with a column for each measure, fiscal year and week; the chain stands in the cell above the table.
PERIOD_RECIPE = {
    "packed_headers": {"fixed": ["Product"], "separator": r"\|", "levels": ["measure", "year", "week"],
                       "measure_level": "measure", "measures": ["Dollar Sales", "Unit Sales"]},
    "metadata_cells": {"retailer": [-1, 0]},
    "metadata": [{"id": "retailer", "from": "retailer"}],
    "steps": [
        {"function": "regex_replace_df", "column_name": "week", "pattern": r"^Week\s+", "replacement": ""},
        {"function": "change_datatype", "dtype": {"year": "int", "week": "int", "Dollar Sales": "double", "Unit Sales": "double"}, "strict": False},
        {"function": "add_fiscal_week_end", "year_column": "year", "week_column": "week"},
        {"function": "rename_headers", "rename": {"Product": "product", "Dollar Sales": "sales_dollars", "Unit Sales": "sales_units"}},
        {"function": "add_metadata_values", "metadata_columns": ["retailer"]},
        {"function": "filter_and_order_columns", "columns": ["retailer", "product", "week", "sales_dollars", "sales_units"]},
    ],
}


def ingest_period_reports(grid: DataFrame, recipe: dict = PERIOD_RECIPE) -> tuple[DataFrame, DataFrame]:
    """Rows of reports with packed column names, reshaped as the recipe says, and the tables rejected for uneven names."""
    tables, rows = reports.detect_tables(grid)
    long, rejected = reports.unpivot_packed(tables, rows, **recipe["packed_headers"])
    places = [(name, row, column) for name, (row, column) in recipe["metadata_cells"].items()]
    cells = with_sheet_key(reports.metadata_cells(tables, rows, places, [])).drop("sheet")
    return recipes.apply_recipe(long, recipe, cells), rejected


def run_standardize(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Standardize every report table that has store ids; write rejected rows and tables below ``out_dir``."""
    good, bad_rows, bad_tables = reports.standardize_tables(*reports.detect_tables(Tables(spark, folder).report_rows))
    bad_rows.write.mode("errorifexists").parquet(f"{out_dir}/rejected_rows")
    bad_tables.write.mode("errorifexists").parquet(f"{out_dir}/rejected_tables")
    return good


def standardize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Standard names and values for every report table with store ids, with rejects in a fresh folder."""
    return run_standardize(spark, folder, scratch_dir(spark, "standardized"))
