"""Region loading, packed column names, whole-table standardizing and counted replacements on small made-up reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelift.functions.text import replace_pattern
from storelift.operators import calendar, reports
from storelift.plans import landing

GRID = "file_path string, sheet string, row_no long, cells array<string>"


def grid(spark, **files):
    """Made-up report files, each a list of rows."""
    return spark.createDataFrame([(name, None, i, cells) for name, rows in files.items() for i, cells in enumerate(rows)], GRID)


@pytest.mark.parametrize("pattern,new,count,expected", [
    (r"([0-9]+)(oz|pk)", r"\1 \2", None, "A 12 OZ 8 pk 3 oz"),
    (r"([0-9]+)(oz|pk)", r"\1 \2", 1, "A 12 OZ 8pk 3oz"),
    (r"([0-9]+)(oz|pk)", r"\g<2>\1$", 2, "A OZ12$ pk8$ 3oz"),
    (r"^", "> ", 1, "> A 12OZ 8pk 3oz"),
    (r"nothing", "x", 1, "A 12OZ 8pk 3oz"),
    (r"(?<=8)pk(?= 3)", "", 1, "A 12OZ 8 3oz"),
])
def test_counted_replacement(spark, pattern, new, count, expected):
    df = spark.createDataFrame([("A 12OZ 8pk 3oz",), (None,)], "t string")
    assert [r[0] for r in df.select(replace_pattern("t", pattern, new, count=count)).collect()] == [expected, None]


def test_table_settings_override_common_ones(spark):
    files = grid(spark, a=[["Store 1", "", "Store 2"], ["Sales", " Week ", "Sales"], ["1", " x ", ""], ["", "", ""], ["h", "i", ""], ["7", "8", "9"]])
    regions = spark.createDataFrame([("a", None, 0, 0, 2, 2, None), ("a", None, 1, 4, 5, None, [1, 2])],
                                    "file_path string, sheet string, table_no int, start_row long, end_row long, header_rows int, columns array<int>")
    out = {tuple(r)[2:] for r in reports.load_regions(regions, files, columns=[0, 1]).collect()}
    assert out == {(0, 2, 0, "Store 1|Sales", "1"), (0, 2, 1, "Week", " x "), (1, 5, 1, "i", "8"), (1, 5, 2, "", "9")}


def test_packed_names_of_uneven_depth_reject_the_table(spark):
    files = grid(spark,
                 good=[["corner"], ["Product", "Dollar Sales | 2024 | Week 1", "Unit Sales|2024|Week 1", "Unit Sales | 2023 | Week 52"],
                       [" soup ", "1.50", "2", ""], ["tea", "", "", "4"]],
                 uneven=[["corner"], ["Product", "Dollar Sales | 2024 | Week 1", "Unit Sales | 2024"], ["soup", "1", "2"]])
    rows, rejected = landing.ingest_period_reports(files)
    assert {tuple(r) for r in rows.collect()} == {("corner", " soup ", dt.date(2024, 2, 10), 1.5, 2.0),
                                                  ("corner", "tea", dt.date(2024, 2, 3), None, 4.0)}
    assert [r["file_path"] for r in rejected.collect()] == ["uneven"]


def test_whole_tables_become_standard(spark):
    header = [" STORE ID", "Banner", "Zip", "Product", "Dollar Sales 2024"]
    files = grid(spark,
                 a=[header, ["42", "Red Fox ", "501", " Tea ", "$1,200.50"], ["RED FOX 7", "red fox", " ", "Tea", "12d"],
                    ["Blue Owl 3", "Red Fox", "1", "Tea", "1"], ["5", "Blue Owl", "", "", "NaN"], ["Lone  Shop", "", "", "x", "-2"]],
                 # The other file's banners don't count here.
                 b=[header, ["Blue Owl 3", "Red Fox", "1", "Tea", "1"]],
                 twice=[["Store ID", "Zip", "zip_code"], ["1", "2", "3"]],
                 other=[["Store", "Product"], ["1", "2"]])
    good, bad_rows, bad_tables = reports.standardize_tables(*reports.detect_tables(files))
    columns = ["file_path", "row_no", "store_id", "store_banner", "zipcode", "product", "sales_dollars"]
    assert {tuple(r) for r in good.select(columns).collect()} == {
        ("a", 1, "red_fox_42", "red_fox", "00501", " Tea ", 1200.5), ("a", 2, "red_fox_7", "red_fox", None, "Tea", None),
        ("a", 4, "blue_owl_5", "blue_owl", None, None, None), ("a", 5, "lone_shop", None, None, "x", -2.0),
        ("b", 1, "red_fox_blue_owl_3", "red_fox", "00001", "Tea", 1.0)}
    assert [(r["file_path"], r["row_no"]) for r in bad_rows.collect()] == [("a", 3)]
    assert [r["file_path"] for r in bad_tables.collect()] == ["twice"]


def test_shared_days_by_hand(spark):
    day = dt.date
    rows = [(1, "r", "b", day(2024, 1, 20), day(2024, 3, 10), day(2023, 11, 1), day(2023, 12, 31)),
            (2, "r", "b", day(2024, 3, 10), day(2024, 4, 1), day(2023, 12, 31), day(2024, 2, 1)),
            (3, "r", "b", day(2024, 3, 10), day(2024, 3, 9), day(2025, 1, 1), day(2025, 1, 2)),
            (4, "s", "b", day(2024, 1, 1), day(2024, 4, 1), day(2023, 1, 1), day(2023, 12, 31))]
    campaigns = spark.createDataFrame(rows, "campaign_id long, retailer string, brand string, campaign_start date, campaign_end date, "
                                            "history_start date, history_end date").withColumns(
        {"include_products": F.lit(None).cast("array<string>"), "exclude_stores": F.lit(None).cast("array<string>")})
    assert [tuple(r) for r in calendar.shared_days(campaigns).collect()] == [(1, 2, "r", "b", 1, 1, 13, 0)]
