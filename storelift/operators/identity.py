"""Report file identity (client, brand, chain, dates) and canonical lake names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelift.functions.dates import parse_week_cell
from storelift.functions.text import strip_text
from storelift.operators.common import broadcast_if_small
from storelift.operators.reports import TIME_CELL, table_rows
from storelift.session import ensure_checkpoint_dir

# Escapes that stand for one character or place. Patterns with others, such as quoted parts or character codes, are not taken apart.
PLAIN_ESCAPE = r"\\(?:[^A-Za-z0-9]|[sSdDwWbB])"


def required_letters(pattern: Column) -> Column:
    """The longest run of letters that every match of a pattern holds, in lower case; '' where none of three letters can be told."""
    rest = F.regexp_replace(F.lower(F.regexp_replace(pattern, PLAIN_ESCAPE, "~")), r"\[[^\]]*\]|\+[?+]*", "~")
    for _ in range(4):  # groups, the innermost first
        rest = F.regexp_replace(rest, r"\([^()]*\)", "~")
    readable = ~rest.rlike(r"[\\|()\[\]]") & ~pattern.rlike(r"\(\?[A-Za-z-]*x")
    rest = F.regexp_replace(rest, r".(?:[*?]|\{[^}]*\})[?+]*", "~")
    runs = F.transform(F.regexp_extract_all(rest, F.lit("([a-z]{3,})"), 1), lambda run: F.struct(F.length(run).alias("n"), run.alias("run")))
    return F.when(readable, F.coalesce(F.array_max(runs)["run"], F.lit(""))).otherwise("")


def named_brands(texts: DataFrame, brands: DataFrame) -> DataFrame:
    """Every distinct text with each brand whose pattern finds it: (text, brand).

    Texts look up the brands by three letters that a match must hold, so each text
    meets few patterns however long the dictionary is. Brands whose pattern has no
    such letters are tried on all texts.
    """
    usable = brands.where("brand IS NOT NULL AND brand_regex IS NOT NULL").select("brand", "brand_regex").distinct()
    index = usable.withColumn("letters", required_letters(F.col("brand_regex"))).withColumn("key", F.substring("letters", 1, 3))
    keys = F.regexp_extract_all(F.lower("text"), F.lit("(?=([a-z]{3}))"), 1)
    if not index.where("key = ''").isEmpty():
        keys = F.concat(keys, F.array(F.lit("")))
    keyed = texts.where("text IS NOT NULL").distinct().select("text", F.explode(F.array_distinct(keys)).alias("key"))
    found = F.lower("text").contains(F.col("letters")) & F.rlike("text", F.concat(F.lit("(?i)"), "brand_regex"))
    return keyed.join(broadcast_if_small(index), "key").where(found).select("text", "brand").distinct()


def identify_files(tables: DataFrame, rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Client, brand, chain and covered weeks of every file of a grid.

    The brand comes from the first row (by sheet, then row) with a cell that
    some brand pattern finds; if that row names several brands, or none does,
    from the file name; otherwise it is an error. The chain is the path
    segment after the client's. Dates span the 'Time:Week Ending MM-DD-YY'
    cells and the 'Week Ending' column. On error the identity is null.

    A brand without a pattern is never found. Of a brand's clients, the first by name counts.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    files = rows.select("file_path", F.regexp_extract("file_path", r"[^/]*$", 0).alias("text")).distinct()
    cells = rows.select("file_path", "sheet_key", "row_no", F.explode("cells").alias("text"))
    named = named_brands(cells.select("text").union(files.select("text")), brands).checkpoint()
    hits = cells.join(broadcast_if_small(named), "text").groupBy("file_path", "sheet_key", "row_no").agg(F.collect_set("brand").alias("_hit"))
    first_hits = hits.groupBy("file_path").agg(F.min_by("_hit", F.struct("sheet_key", "row_no")).alias("_row_brands"))
    name_hits = named.groupBy("text").agg(F.collect_set("brand").alias("_name_brands"))
    files = files.join(name_hits, "text", "left").drop("text")
    time_dates = (rows.filter(F.col("_first").rlike(TIME_CELL))
                  .select("file_path", F.to_date(F.try_to_timestamp(F.regexp_extract("_first", TIME_CELL, 1),
                                                                    F.lit("MM-dd-yy"))).alias("_d")))
    wide = table_rows(tables.filter(F.col("layout") == "wide"), rows).filter(F.col("offset") >= 2)
    week_pos = F.array_position("h2t", "Week Ending")
    week_dates = wide.select("file_path", parse_week_cell(strip_text(F.when(week_pos > 0, F.try_element_at(
        "cells", week_pos.cast("int"))))).alias("_d"))
    spans = time_dates.unionByName(week_dates).groupBy("file_path").agg(F.min("_d").alias("_start"),
                                                                       F.max("_d").alias("_end"))
    out = files.join(first_hits, "file_path", "left").join(spans, "file_path", "left")
    brand = (F.when(F.size(F.coalesce("_row_brands", F.array())) == 1, F.col("_row_brands")[0])
             .when(F.size("_name_brands") == 1, F.col("_name_brands")[0]))
    out = out.withColumn("_brand", brand)
    clients = brands.groupBy(F.col("brand").alias("_brand")).agg(F.min("client").alias("_client"))
    out = out.join(broadcast_if_small(clients), "_brand", "left")
    segments = F.split("file_path", "/")
    chain = F.try_element_at(segments, (F.array_position(segments, F.col("_client")) + 1).cast("int"))
    error = (F.when(F.col("_brand").isNull() & (F.size("_name_brands") > 1), F.lit("several brands match"))
             .when(F.col("_brand").isNull(), F.lit("no brand found"))
             .when(F.col("_start").isNull(), F.lit("no week dates found"))
             .when(chain.isNull(), F.lit("no chain in path")))
    out = out.withColumn("_chain", chain).withColumn("error", error)
    ok = F.col("error").isNull()
    return out.select("file_path", F.when(ok, F.col("_client")).alias("client"), F.when(ok, F.col("_brand")).alias("brand"),
                      F.when(ok, F.col("_chain")).alias("chain"), F.when(ok, F.col("_start")).alias("start_date"),
                      F.when(ok, F.col("_end")).alias("end_date"), "error")


def _key_part(col):
    text = F.lower(strip_text(col.cast("string")))
    listed = F.array_join(F.array_sort(F.transform(F.split(text, ","), lambda p: strip_text(p))), "_")
    return F.when(text.contains(","), listed).otherwise(text)


def canonical_paths(identity: DataFrame, prefix: str = "sales", suffix: str = "", extension: str = "csv.bz2") -> DataFrame:
    """Canonical lake key and folder of identified files.

    The key joins prefix, client, brand, chain, start and end date
    (YYYY-MM-DD) and suffix with '_', lower case, without empty parts; comma
    lists are sorted. The folder is client/brand/chain/YYYY/MM of the start date.
    """
    ok = identity.filter(F.col("error").isNull())
    parts = F.array(F.lit(prefix), _key_part(F.col("client")), _key_part(F.col("brand")), _key_part(F.col("chain")),
                    F.date_format("start_date", "yyyy-MM-dd"), F.date_format("end_date", "yyyy-MM-dd"), F.lit(suffix))
    key = F.concat(F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != "")), "_"), F.lit("." + extension))
    folder = F.lower(F.concat_ws("/", "client", "brand", "chain", F.date_format("start_date", "yyyy"),
                                 F.date_format("start_date", "MM")))
    return ok.select("file_path", key.alias("file_key"), folder.alias("partition_path")).withColumn(
        "lake_path", F.concat_ws("/", "partition_path", "file_key"))
