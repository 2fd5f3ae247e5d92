"""Retailer report grids: table detection, layouts, unpivoting and ingest.

A grid holds one row per line of a CSV file or row of a workbook sheet:
(file_path, sheet, row_no, cells). A cell is filled when it is non-empty
after trimming; a row is blank with no filled cell and wide with two or more.
A table starts at a wide row and runs to the row before the next blank row;
one-cell rows outside tables are metadata of the next table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.functions.dates import parse_week_cell
from storelift.functions.text import (bad_money, parse_money, parse_number, standard_address, standard_banner,
                                      standard_column_name_expr, standard_zip, strip_text, trim_cell, underscore_spaces)
from storelift.operators.common import spread, with_sheet_key
from storelift.operators.scan import running_max, running_sum
from storelift.operators.stores import with_standard_ids
from storelift.session import ensure_checkpoint_dir

FILE_KEYS = ["file_path", "sheet_key"]
TIME_CELL = r"^Time:Week Ending (\d{2}-\d{2}-\d{2})"
STORE_LABEL = r"^Store \d+$"


def _nonempty(c):
    return trim_cell(c) != ""


def classify_rows(grid: DataFrame) -> DataFrame:
    """Grid rows with filled-cell count, first filled cell and block number.

    Blocks are maximal runs of non-blank rows: the running count of blank
    rows up to each row.
    """
    rows = (with_sheet_key(spread(grid))
            .withColumn("_filled", F.size(F.filter("cells", _nonempty)))
            .withColumn("_first", F.try_element_at(F.filter("cells", _nonempty), F.lit(1))))
    return running_sum(rows, FILE_KEYS, "row_no", (F.col("_filled") == 0).cast("long"), "_block")


def detect_tables(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tables, rows): tables with span, metadata and header rows; rows with their block.

    Table columns: file_path, sheet, sheet_key, _block, table_no, start_row,
    end_row, metadata, h1, h2 (the first two rows), layout ('stacked', 'wide'
    or null when the header has no 'Product' cell).
    """
    # The classified rows and the block list feed every branch below and the callers'
    # steps; writing them once stops each branch from re-deriving the grid.
    ensure_checkpoint_dir(grid.sparkSession)
    rows = classify_rows(grid).checkpoint()
    nonblank = rows.filter(F.col("_filled") > 0)
    blocks = nonblank.groupBy("file_path", "sheet", "sheet_key", "_block").agg(
        F.min(F.when(F.col("_filled") >= 2, F.col("row_no"))).alias("start_row"), F.max("row_no").alias("end_row"))
    # Blocks are far fewer than rows; the next block holding a table is a suffix minimum over blocks.
    later = Window.partitionBy(*FILE_KEYS).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
    blocks = blocks.withColumn("_table_block",
                               F.min(F.when(F.col("start_row").isNotNull(), F.col("_block"))).over(later)).checkpoint()
    tables = blocks.filter(F.col("start_row").isNotNull()).withColumn(
        "table_no", (F.row_number().over(Window.partitionBy(*FILE_KEYS).orderBy("start_row")) - 1).cast("int"))
    meta_rows = (nonblank.filter(F.col("_filled") == 1)
                 .join(blocks.select(*FILE_KEYS, "_block", F.col("start_row").alias("_bs"), "_table_block"),
                       [*FILE_KEYS, "_block"])
                 .filter(F.col("_bs").isNull() | (F.col("row_no") < F.col("_bs")))
                 .filter(F.col("_table_block").isNotNull()))
    metadata = meta_rows.groupBy(*FILE_KEYS, F.col("_table_block").alias("_block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", "_first"))), lambda s: s["_first"]).alias("metadata"))
    heads = (nonblank.join(tables.select(*FILE_KEYS, "_block", "start_row"), [*FILE_KEYS, "_block"])
             .filter(F.col("row_no") <= F.col("start_row") + 1)
             .groupBy(*FILE_KEYS, "_block")
             .agg(F.max(F.when(F.col("row_no") == F.col("start_row"), F.col("cells"))).alias("h1"),
                  F.max(F.when(F.col("row_no") == F.col("start_row") + 1, F.col("cells"))).alias("h2")))
    tables = (tables.join(metadata, [*FILE_KEYS, "_block"], "left").join(heads, [*FILE_KEYS, "_block"], "left")
              .withColumn("metadata", F.coalesce("metadata", F.array().cast("array<string>"))))
    tables = (tables.withColumn("h1t", F.transform("h1", lambda c: trim_cell(c)))
              .withColumn("h2t", F.transform(F.coalesce("h2", F.array().cast("array<string>")), lambda c: trim_cell(c))))
    wide = F.exists("h1t", lambda c: c.rlike(STORE_LABEL)) & F.array_contains("h2t", "Product")
    layout = F.when(wide, F.lit("wide")).when(F.array_contains("h1t", "Product"), F.lit("stacked"))
    return tables.withColumn("layout", layout).checkpoint(), rows


def table_rows(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Non-blank rows inside tables, with the table's columns and ``offset`` from its first row."""
    return (rows.filter(F.col("_filled") > 0)
            .join(tables.drop("sheet"), [*FILE_KEYS, "_block"])
            .filter(F.col("row_no") >= F.col("start_row"))
            .withColumn("offset", F.col("row_no") - F.col("start_row")))


def table_summary(tables: DataFrame) -> DataFrame:
    """The public table list: span and metadata per (file_path, sheet, table_no)."""
    return tables.select("file_path", "sheet", "table_no", "start_row", "end_row", "metadata")


def _cell_by_header(trimmed_header: str, name: str):
    pos = F.array_position(trimmed_header, name)
    return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))


def wide_columns(tables: DataFrame) -> DataFrame:
    """Per wide table: each store label with the positions of its dollar and unit cells,
    and the positions of the product and week columns (1-based, 0 when absent)."""
    labels = F.array_distinct(F.filter("h1t", lambda lab: lab != ""))
    positions = F.sequence(F.lit(1), F.size("h1t"))

    def position(label, measure: str):
        hits = F.filter(positions, lambda i: (F.element_at("h1t", i) == label)
                        & (F.coalesce(F.try_element_at("h2t", i), F.lit("")) == measure))
        return F.coalesce(F.try_element_at(hits, F.lit(1)), F.lit(0))

    return (tables.filter(F.col("layout") == "wide")
            .withColumn("_stores", F.transform(labels, lambda lab: F.struct(
                lab.alias("label"), position(lab, "Dollar Sales").alias("d"), position(lab, "Unit Sales").alias("u"))))
            .withColumn("_product_pos", F.array_position("h2t", "Product"))
            .withColumn("_week_pos", F.array_position("h2t", "Week Ending")))


def _at(pos):
    return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))


def unpivot_wide(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Wide tables ('Store N' labels over measure pairs) to one row per data row and store.

    Pairs whose two cells are empty are dropped; cell text is kept as stored.
    Column positions are resolved once per table, so each row only indexes
    its cells.
    """
    data = table_rows(wide_columns(tables), rows).filter(F.col("offset") >= 2)
    pairs = F.transform("_stores", lambda st: F.struct(
        st["label"].alias("store_label"),
        F.when(st["d"] > 0, F.try_element_at("cells", st["d"].cast("int"))).alias("dollar_sales"),
        F.when(st["u"] > 0, F.try_element_at("cells", st["u"].cast("int"))).alias("unit_sales")))
    out = data.select("file_path", "sheet", "sheet_key", "_block", "table_no", "row_no", "metadata",
                      _at(F.col("_product_pos")).alias("product"), _at(F.col("_week_pos")).alias("week_text"),
                      F.explode(pairs).alias("_p"))
    empty = F.coalesce(trim_cell(F.col("_p.dollar_sales")) == "", F.lit(True)) & F.coalesce(
        trim_cell(F.col("_p.unit_sales")) == "", F.lit(True))
    return out.filter(~empty).select("file_path", "sheet", "sheet_key", "_block", "table_no", "row_no", "metadata",
                                     "_p.store_label", "product", "week_text", "_p.dollar_sales", "_p.unit_sales")


def stacked_rows(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Data rows of stacked tables with their cells picked by header name and the week above them."""
    timed = running_max(rows, FILE_KEYS, "row_no",
                        F.when(F.col("_first").rlike(TIME_CELL),
                               F.struct(F.col("row_no").alias("r"),
                                        F.regexp_extract("_first", TIME_CELL, 1).alias("t"))),
                        "_time")
    data = table_rows(tables.filter(F.col("layout") == "stacked"), timed).filter(F.col("offset") >= 1)
    return data.select(
        "file_path", "sheet", "row_no",
        _cell_by_header("h1t", "Store ID").alias("raw_store_id"),
        _cell_by_header("h1t", "Banner").alias("raw_banner"),
        _cell_by_header("h1t", "Zip").alias("raw_zip"),
        _cell_by_header("h1t", "Product").alias("raw_product"),
        _cell_by_header("h1t", "Dollar Sales").alias("dollar_sales"),
        _cell_by_header("h1t", "Unit Sales").alias("unit_sales"),
        F.to_date(F.try_to_timestamp(F.col("_time.t"), F.lit("MM-dd-yy"))).alias("week"))


def parse_report_money(stacked: DataFrame) -> DataFrame:
    """Numbers from the money and unit cells of stacked rows, flagging unreadable money."""
    return stacked.select("file_path", "sheet", "row_no", parse_money("dollar_sales").alias("sales_dollars"),
                          parse_number("unit_sales").alias("sales_units"), bad_money("dollar_sales").alias("bad_money"))


def ingest(tables: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tidy store-week-product rows from both layouts, and rows whose id names another banner.

    Stacked rows carry their own store, banner and ZIP and take the week of
    the nearest 'Time:Week Ending' row above. Wide rows take the store number
    from the 'Store N' label, the banner from the 'Retailer:' metadata and the
    week from the 'Week Ending' cell.
    """
    stacked = stacked_rows(tables, rows).select(
        "file_path", "sheet", "row_no", "raw_store_id", "raw_banner", "raw_zip", "raw_product", "dollar_sales",
        "unit_sales", "week")
    wide = unpivot_wide(tables, rows)
    retailer = F.try_element_at(F.filter("metadata", lambda m: m.rlike(r"^\s*Retailer:")), F.lit(-1))
    wide = wide.select(
        "file_path", "sheet", "row_no",
        F.regexp_extract(strip_text("store_label"), r"(\d+)$", 1).alias("raw_store_id"),
        F.regexp_replace(retailer, r"^\s*Retailer:\s*", "").alias("raw_banner"),
        F.lit(None).cast("string").alias("raw_zip"), F.col("product").alias("raw_product"), "dollar_sales",
        "unit_sales", parse_week_cell(strip_text("week_text")).alias("week"))
    both = stacked.unionByName(wide)
    marked = with_standard_ids(both, "raw_store_id", "raw_banner")
    zip_text = F.when(strip_text("raw_zip") != "", strip_text("raw_zip"))
    good = marked.filter(~F.col("_reject")).select(
        "file_path", "sheet", "row_no", F.col("_sid").alias("store_id"), "week",
        strip_text("raw_product").alias("product"), parse_money("dollar_sales").alias("sales_dollars"),
        parse_number("unit_sales").alias("sales_units"), standard_zip(zip_text).alias("zipcode"))
    rejected = marked.filter(F.col("_reject")).select("file_path", "sheet", "row_no", "raw_store_id", "raw_banner")
    return good, rejected


def header_names(tables: DataFrame) -> DataFrame:
    """Header cells of each table: its first row, plus the second for wide tables; empty cells skipped."""
    first = tables.select("file_path", "sheet", "table_no", F.lit(0).alias("level"), F.posexplode("h1").alias("col", "header_name"))
    second = tables.filter(F.col("layout") == "wide").select(
        "file_path", "sheet", "table_no", F.lit(1).alias("level"), F.posexplode("h2").alias("col", "header_name"))
    return first.unionByName(second).filter(_nonempty(F.col("header_name")))


def standardize_column_names(tables: DataFrame) -> DataFrame:
    """Distinct header texts with their standard names."""
    return (header_names(tables).select("header_name").distinct()
            .withColumn("standard_name", standard_column_name_expr("header_name")))


def header_collisions(tables: DataFrame) -> DataFrame:
    """Tables whose column names repeat before or after standardizing (checked on the last header row)."""
    names = header_names(tables)
    last = names.groupBy("file_path", "sheet", "table_no").agg(F.max("level").alias("_lvl"))
    cols = names.join(last, ["file_path", "sheet", "table_no"]).filter(F.col("level") == F.col("_lvl"))
    wide_label = tables.select("file_path", "sheet", "table_no", "h1")
    cols = cols.join(wide_label, ["file_path", "sheet", "table_no"]).withColumn(
        "_name", F.concat_ws("|", F.when(F.col("level") == 1, strip_text(F.try_element_at("h1", (F.col("col") + 1).cast("int")))),
                             F.col("header_name")))
    std = F.concat_ws("|", F.when(F.col("level") == 1, strip_text(F.try_element_at("h1", (F.col("col") + 1).cast("int")))),
                      standard_column_name_expr("header_name"))
    checks = cols.groupBy("file_path", "sheet", "table_no").agg(
        (F.count("*") - F.countDistinct("_name")).alias("repeated_before"),
        (F.count("*") - F.countDistinct(std)).alias("repeated_after"))
    return checks.filter((F.col("repeated_before") > 0) | (F.col("repeated_after") > 0))


def header_depth(tables: DataFrame, merges: DataFrame) -> DataFrame:
    """Header rows of each table, from the merged cell ranges of its sheet.

    The header runs from the table's first row to the lowest row of any range that
    crosses the first row. A table without such a range has one header row.
    """
    ranges = with_sheet_key(merges).select(*FILE_KEYS, "first_row", "last_row")
    crossing = (tables.select(*FILE_KEYS, "table_no", "start_row").join(ranges, FILE_KEYS)
                .filter(F.col("start_row").between(F.col("first_row"), F.col("last_row")))
                .groupBy(*FILE_KEYS, "table_no").agg(F.max("last_row").alias("_lowest")))
    rows = F.coalesce(F.col("_lowest") - F.col("start_row") + 1, F.lit(1)).cast("int")
    return tables.join(crossing, [*FILE_KEYS, "table_no"], "left").select(
        "file_path", "sheet", "table_no", "start_row", rows.alias("header_rows"))


def split_squashed_header(names: DataFrame, separator: str = r"\s+(?=\d+ Weeks? Ending)") -> DataFrame:
    """Split names that pack a measure and a period ('Dollar Sales 4 Weeks Ending Apr 18, 2021') into levels.

    Unsplit names repeat on both levels.
    """
    parts = F.split(F.col("header_name"), separator, 2)
    return names.withColumn("measure", F.element_at(parts, 1)).withColumn(
        "period", F.coalesce(F.try_element_at(parts, F.lit(2)), F.element_at(parts, 1)))


def metadata_cells(tables: DataFrame, rows: DataFrame, common: list[tuple[str, int, int]],
                   specific: list[tuple[str, int, int]]) -> DataFrame:
    """Configured metadata cells per table: (id, row offset from the table start, column).

    Table-specific specs win over common ones with the same id. A missing row
    or a column past the row's end gives ''.
    """
    merged = {mid: (r, c) for mid, r, c in common}
    merged.update({mid: (r, c) for mid, r, c in specific})
    spec = F.array(*[F.struct(F.lit(mid).alias("meta_id"), F.lit(r).alias("r"), F.lit(c).alias("c"))
                     for mid, (r, c) in sorted(merged.items())])
    wanted = tables.select("file_path", "sheet", "sheet_key", "table_no", "start_row", F.explode(spec).alias("_s"))
    wanted = wanted.withColumn("_row", F.col("start_row") + F.col("_s.r"))
    cells = rows.select(*FILE_KEYS, F.col("row_no").alias("_row"), "cells")
    joined = wanted.join(cells, [*FILE_KEYS, "_row"], "left")
    value = F.coalesce(F.try_element_at("cells", (F.col("_s.c") + 1).cast("int")), F.lit(""))
    return joined.select("file_path", "sheet", "table_no", F.col("_s.meta_id").alias("meta_id"), value.alias("value"))


def region_frame(tables: DataFrame, rows: DataFrame, header: list[str], header_rows: int = 1,
                 names: list[str] | None = None) -> DataFrame:
    """Data rows of the tables as a frame with one column for each name in ``header``.

    Cells are found by the texts of the table's first row, so tables may order their
    columns as they like; a column that a table lacks is null. Data start after
    ``header_rows`` rows. Columns are named by ``names`` (default: the header
    texts) and keep the table keys.
    """
    data = table_rows(tables, rows).filter(F.col("offset") >= header_rows)
    return data.select("file_path", "sheet", "sheet_key", "table_no", "row_no",
                       *[_cell_by_header("h1t", h).alias(n) for h, n in zip(header, names or header)])


def load_regions(regions: DataFrame, grid: DataFrame, header_rows: int = 1, columns: list[int] | None = None) -> DataFrame:
    """Non-empty cells of chosen regions of a grid, each with the header texts of its column.

    ``regions`` holds file_path, sheet, table_no, start_row and end_row, and may
    hold header_rows and columns (numbers from 0): a region's own settings, which
    win over the common ones where they are not null. Without a choice of
    columns all are loaded. Texts of several header rows are joined by '|'.
    """
    own_rows = F.col("header_rows") if "header_rows" in regions.columns else F.lit(None)
    own_columns = F.col("columns") if "columns" in regions.columns else F.lit(None)
    common_columns = F.lit(None) if columns is None else F.array(*[F.lit(c) for c in columns])
    chosen = with_sheet_key(regions).select(
        *FILE_KEYS, "table_no", "start_row", F.coalesce(own_rows, F.lit(header_rows)).alias("_header_rows"),
        F.coalesce(own_columns, common_columns).cast("array<int>").alias("_columns"),
        F.explode(F.sequence("start_row", "end_row")).alias("row_no"))
    rows = with_sheet_key(grid).select(*FILE_KEYS, "sheet", "row_no", "cells").join(chosen, [*FILE_KEYS, "row_no"])
    in_header = F.col("row_no") < F.col("start_row") + F.col("_header_rows")
    table = [*FILE_KEYS, "table_no"]
    texts = (rows.filter(in_header).select(*table, "row_no", F.posexplode("cells").alias("column_no", "text"))
             .filter(_nonempty(F.col("text"))).groupBy(*table, "column_no")
             .agg(F.array_sort(F.collect_list(F.struct("row_no", trim_cell("text").alias("text")))).alias("_texts")))
    headers = texts.groupBy(*table).agg(F.map_from_entries(F.collect_list(
        F.struct("column_no", F.array_join(F.col("_texts.text"), "|")))).alias("_headers"))
    cells = (rows.filter(~in_header).join(headers, table, "left")
             .select("file_path", "sheet", "table_no", "row_no", "_columns", "_headers", F.posexplode("cells").alias("column_no", "value"))
             .filter((F.col("value") != "") & (F.col("_columns").isNull() | F.array_contains("_columns", F.col("column_no")))))
    header = F.coalesce(F.try_element_at("_headers", F.col("column_no")), F.lit(""))
    return cells.select("file_path", "sheet", "table_no", "row_no", "column_no", header.alias("header"), "value")


def unpivot_packed(tables: DataFrame, rows: DataFrame, fixed: list[str], separator: str, levels: list[str],
                   measure_level: str, measures: list[str]) -> tuple[DataFrame, DataFrame]:
    """Tables whose column names pack several header levels, as one row per data row and combination of the other levels.

    Names are split at the pattern ``separator`` and trimmed. The texts of
    ``measure_level`` name the columns that values go to; the other levels become
    columns of their own. Cells keep their text, and rows empty in all measures
    are left out. Returns (rows, rejected tables); a table is rejected when its
    names, unsplit ones aside, do not all split into ``levels``.
    """
    place = levels.index(measure_level)
    names = F.transform("h1", lambda name: F.transform(F.split(name, separator), lambda part: trim_cell(part)))
    packed = tables.withColumn("_names", names).withColumn("_packed", F.filter("_names", lambda parts: F.size(parts) > 1))
    fits = F.forall("_packed", lambda parts: F.size(parts) == len(levels))
    others = F.array_distinct(F.transform("_packed", lambda parts: F.filter(parts, lambda _, i: i != place)))

    def position(other, measure: str):
        return F.array_position("_names", F.concat(F.slice(other, 1, place), F.array(F.lit(measure)), F.slice(other, place + 1, len(levels))))

    # Columns are found once per table, so each row only indexes its cells.
    groups = F.transform(others, lambda other: F.struct(
        *[F.get(other, F.lit(i)).alias(level) for i, level in enumerate(x for x in levels if x != measure_level)],
        *[position(other, measure).alias(measure) for measure in measures]))
    good = packed.filter(fits).withColumn("_groups", groups).drop("_names", "_packed")
    data = table_rows(good, rows).filter(F.col("offset") >= 1)
    out = data.select("file_path", "sheet", "sheet_key", "table_no", "row_no", *[_cell_by_header("h1t", c).alias(c) for c in fixed],
                      "cells", F.explode("_groups").alias("_g"))
    out = out.select(*[c for c in out.columns if c not in ("cells", "_g")], *[f"_g.{x}" for x in levels if x != measure_level],
                     *[_at(F.col(f"_g.`{m}`")).alias(m) for m in measures])
    filled = [F.coalesce(_nonempty(F.col(f"`{m}`")), F.lit(False)) for m in measures]
    return out.filter(F.array_contains(F.array(*filled), True)), packed.filter(~fits).select("file_path", "sheet", "table_no")


STANDARD_COLUMNS = ("store_id", "store_banner", "store_address", "zipcode", "product", "sales_dollars", "sales_units")


def standardize_tables(tables: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Data rows of every table with store ids, as standard columns with standard values.

    Returns (rows, rejected rows, rejected tables). A row is rejected when its
    id names another banner of its own table, a table when two of its column
    names are the same or become so. Empty cells and missing columns are null.
    """
    named = tables.withColumn("_names", F.transform("h1", lambda c: standard_column_name_expr(c)))
    named = named.filter(F.array_contains("_names", "store_id"))
    used = F.filter("_names", lambda name: name != "")
    collides = F.size(used) > F.size(F.array_distinct(used))
    data = table_rows(named.filter(~collides), rows).filter(F.col("offset") >= 1)

    def cell(name: str):
        value = _cell_by_header("_names", name)
        return F.when(_nonempty(value), value).alias(name)

    data = data.select("file_path", "sheet", "sheet_key", "table_no", "row_no", *[cell(name) for name in STANDARD_COLUMNS])
    table = [*FILE_KEYS, "table_no"]
    banners = data.groupBy(*table).agg(F.collect_set(standard_banner("store_banner")).alias("_table_banners"))
    marked = with_standard_ids(data.join(banners, table), banners=F.col("_table_banners"))
    good = marked.filter(~F.col("_reject")).select(
        "file_path", "sheet", "row_no", F.coalesce("_sid", underscore_spaces("store_id_before_banner")).alias("store_id"),
        "store_id_before_banner", F.col("_banner").alias("store_banner"), standard_address("store_address").alias("store_address"),
        standard_zip("zipcode").alias("zipcode"), "product", parse_money("sales_dollars").alias("sales_dollars"), "sales_units")
    rejected = marked.filter("_reject").select("file_path", "sheet", "table_no", "row_no", "store_id", "store_banner")
    return good, rejected, named.filter(collides).select("file_path", "sheet", "table_no", F.col("h1").alias("header"))
