"""Report grids, counter files, lake merges and landing on small inputs the tests build, odd rows included."""

import bz2
import csv
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from storelift.operators import identity, reports, scan
from storelift.plans import landing

GRID = "file_path string, sheet string, row_no long, cells array<string>"


def _grid(spark, files):
    rows = []
    for (path, sheet), lines in files.items():
        width = max(len(x) for x in lines)
        for i, cells in enumerate(lines):
            rows.append((path, sheet, i, list(cells) + [""] * (width - len(cells))))
    return spark.createDataFrame(rows, GRID)


STACKED = [
    ["Acme Store Sales Report"], ["Time:Week Ending 02-10-24"],
    ["Store ID", "Banner", "Store Address", "Zip", "Product", "Dollar Sales", "Unit Sales"],
    [" 3 ", "Acme ", "1 Main St", "501", "Crunchly Chips ", "$1,234.50", "12"],
    ["Acme 4", "ACME", "2 Main St", "1234.0", "Crunchly Bar", "N/A", ""],
    ["one-cell data row inside the table"],
    [], [],
    ["Acme Store Sales Report"], ["   "], ["Time:Week Ending 02-17-24"],
    ["Store ID", "Banner", "Store Address", "Zip", "Product", "Dollar Sales", "Unit Sales"],
    ["3", "Acme", "1 Main St", "00501-1234", "Crunchly Chips", "-$3.20", "1"],
    [], ["Made-up trailing note for the test."],
]
WIDE = [
    ["Retailer: Acme"], ["Product Group: Crunchly"], ["Time: 4 Weeks Ending Feb 17, 2024"], [],
    ["", "", "Store 7", "Store 7", "Store 9", "Store 9"],
    ["Product", "Week Ending", "Dollar Sales", "Unit Sales", "Dollar Sales", "Unit Sales"],
    ["Crunchly Chips", "2/10/2024", "10.00", "1", "", ""],
    ["Crunchly Chips", "02/17/2024", "$5", "", "7.5", "2"],
    [], ["Made-up trailing note."],
]


@pytest.fixture(scope="module")
def grid(spark):
    return _grid(spark, {("inbound/acme_client/acme/crunchly_acme_weekly.csv", None): STACKED,
                         ("inbound/acme_client/acme/crunchly_acme_wide.xlsx", "Sheet1"): WIDE,
                         ("inbound/acme_client/acme/crunchly_acme_wide.xlsx", "Notes"): [["Only a note."]]})


def test_detect_tables(grid):
    tables, _ = reports.detect_tables(grid)
    got = sorted((r["file_path"].rsplit("_", 1)[1], r["sheet"], r["table_no"], r["start_row"], r["end_row"],
                  tuple(r["metadata"]), r["layout"]) for r in tables.collect())
    assert got == [
        ("weekly.csv", None, 0, 2, 5, ("Acme Store Sales Report", "Time:Week Ending 02-10-24"), "stacked"),
        ("weekly.csv", None, 1, 11, 12, ("Acme Store Sales Report", "Time:Week Ending 02-17-24"), "stacked"),
        ("wide.xlsx", "Sheet1", 0, 4, 7, ("Retailer: Acme", "Product Group: Crunchly",
                                          "Time: 4 Weeks Ending Feb 17, 2024"), "wide"),
    ]


def test_running_sum_matches_python(spark):
    rows = [("f", i, int(i % 7 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "f string, r long, v long")
    out = scan.running_sum(df, ["f"], "r", F.col("v"), "s", chunk_rows=64).orderBy("r").collect()
    total = 0
    for (f, r, v), got in zip(rows, out):
        total += v
        assert got["s"] == total


def test_unpivot_and_ingest(grid):
    tables, rows = reports.detect_tables(grid)
    wide = {(r["row_no"], r["store_label"]): (r["dollar_sales"], r["unit_sales"])
            for r in reports.unpivot_wide(tables, rows).collect()}
    assert wide == {(6, "Store 7"): ("10.00", "1"), (7, "Store 7"): ("$5", ""), (7, "Store 9"): ("7.5", "2")}
    good, rejected = reports.ingest(tables, rows)
    got = {(r["row_no"], r["store_id"], r["week"], r["product"], r["sales_dollars"], r["sales_units"], r["zipcode"])
           for r in good.collect()}
    assert rejected.count() == 0
    assert got == set([
        (3, "acme_3", dt.date(2024, 2, 10), "Crunchly Chips", 1234.5, 12.0, "00501"),
        (4, "acme_4", dt.date(2024, 2, 10), "Crunchly Bar", None, None, "01234"),
        (5, "one-cell_data_row_inside_the_table", dt.date(2024, 2, 10), "", None, None, None),
        (12, "acme_3", dt.date(2024, 2, 17), "Crunchly Chips", -3.2, 1.0, "00501"),
        (6, "acme_7", dt.date(2024, 2, 10), "Crunchly Chips", 10.0, 1.0, None),
        (7, "acme_7", dt.date(2024, 2, 17), "Crunchly Chips", 5.0, None, None),
        (7, "acme_9", dt.date(2024, 2, 17), "Crunchly Chips", 7.5, 2.0, None),
    ])


def test_identity_and_paths(spark, grid):
    brands = spark.createDataFrame([("crunchly", "acme_client", None, "crunch(ly|ley)"),
                                    ("crunchly_zero", "acme_client", None, "crunchly zero")],
                                   "brand string, client string, display_name string, brand_regex string")
    tables, rows = reports.detect_tables(grid)
    ident = {r["file_path"]: r for r in identity.identify_files(tables, rows, brands).collect()}
    weekly = ident["inbound/acme_client/acme/crunchly_acme_weekly.csv"]
    assert (weekly["client"], weekly["brand"], weekly["chain"], weekly["start_date"], weekly["end_date"]) == (
        "acme_client", "crunchly", "acme", dt.date(2024, 2, 10), dt.date(2024, 2, 17))
    paths = {r["file_path"]: r["lake_path"] for r in identity.canonical_paths(
        identity.identify_files(tables, rows, brands)).collect()}
    assert paths["inbound/acme_client/acme/crunchly_acme_wide.xlsx"] == (
        "acme_client/crunchly/acme/2024/02/sales_acme_client_crunchly_acme_2024-02-10_2024-02-17.csv.bz2")


# ---------------------------------------------------------------- counters

LINES = [
    ("dsrow_x-p0_2024-09-01.json", 0, '1_10||{"imp": 100, "clicks": 5, "ctr": 5.0}'),
    ("dsrow_x-p0_2024-09-02.json", 0, '1_10||{"imp": 150, "clicks": 6, "ctr": 4.0}'),
    ("dsrow_x-p0_2024-09-02.json", 1, '1_10||{"imp": 150, "clicks": 6, "ctr": 4.0}'),
    ("dsrow_x-p0_2024-09-03.json", 0, '1_10||{"imp": 20, "clicks": 1, "ctr": 5.0}'),
    ("dsrow_x-p0_2024-09-05.json", 0, '1_10||{"imp": 40, "clicks": 2, "ctr": 5.0}'),
    ("dsrow_x-p0_2024-09-05.json", 1, '1_10||{"imp": 40, "clicks": 2, "ct'),
    ("dsrow_x-p0_2024-09-05.json", 2, '1_10_7||{"imp": 40, "clicks": 2, "ctr": 5.0}'),
    ("metadsrow_x-p0_2024-09-01.json", 0, '1_10_7||{"imp": 9, "clicks": 1, "ctr": 11.1}'),
    ("metadsrow_x-p0_2024-09-02.json", 0, '1_10_7||{"imp": 19, "clicks": 1, "ctr": 5.3}'),
    ("metadsrow_x-p0_2024-09-02.json", 1, '1_10||{"imp": 19, "clicks": 1, "ctr": 5.3}'),
]


# ---------------------------------------------------------------- lake

LAKE = ("store_id string, retailer string, client string, brand string, week date, product string, product_cat string, "
        "product_sub_cat string, store_division string, sales_dollars double, sales_units double, sales_volume double, "
        "time_frame string, source_file string, loaded_at timestamp_ntz")


def _lake_row(store, file, loaded, dollars):
    return (store, "r", "c", "b", dt.date(2024, 1, 6), "p", None, None, None, dollars, None, None, "weekly", file,
            dt.datetime(2024, 1, loaded))


def test_landing_resumes_after_a_stop(spark, data_root, monkeypatch):
    """A run that stops after moving its first file lands every file once when it is started again."""
    lake_dir = tempfile.mkdtemp(prefix="storelift-test-lake-")
    folder = os.path.join(data_root, "sf0.001")
    move = landing.move_into_place

    def stop(spark, moves):
        move(spark, moves[:1])
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(landing, "move_into_place", stop)
    with pytest.raises(RuntimeError):
        landing.run_ingest(spark, folder, lake_dir)
    monkeypatch.setattr(landing, "move_into_place", move)
    manifest = landing.run_ingest(spark, folder, lake_dir)[1].where("status = 'landed'").collect()
    found = [x for _, _, names in os.walk(f"{lake_dir}/data") for x in names if not x.startswith(".")]
    assert sorted(found) == sorted(r["file_key"] for r in manifest) and found


def test_geocode_conflicts_on_a_small_folder(spark):
    import datetime as _dt

    from storelift.plans import geography

    folder = tempfile.mkdtemp(prefix="storelift-test-folder-")
    # Made-up stores and geocoder results.
    spark.createDataFrame(
        [("1", "Acme", "1 Main St", "Town", "ST", "501", 40.0, -100.0, None),
         ("2", "Acme", "2 Main St", "Town", "ST", "00502", 40.1, -100.1, None),
         ("3", "Acme", "3 Main St", "Town", "ST", "503", 40.2, -100.2, None)],
        "store_id string, store_banner string, store_address string, city string, state string, zipcode string, "
        "latitude double, longitude double, url string").write.parquet(os.path.join(folder, "store_list.parquet"))
    spark.createDataFrame(
        [("acme_1", "q", "1 Main St, Town, ST 00501, United States", "https://m.example.invalid/@40.0,-100.0,17z",
          _dt.datetime(2024, 1, 1)),
         ("acme_2", "q", "2 Main St, Town, ST 99999", "https://m.example.invalid/@41.1,-100.1,17z",
          _dt.datetime(2024, 1, 1)),
         ("acme_2", "q", "2 Main St, Town, ST 00502", None, _dt.datetime(2023, 1, 1)),
         ("acme_3", "q", "3 Main St, Town, ON M4M 3G6, Canada", None, _dt.datetime(2024, 1, 1))],
        "store_id string, search_text string, result_address string, map_url string, crawled_at timestamp_ntz"
    ).write.parquet(os.path.join(folder, "geocode_hits.parquet"))
    got = {r["store_id"]: (r["zipcode"], r["geo_zipcode"], r["distance"]) for r in
           geography.geocode_conflicts(spark, folder).collect()}
    assert set(got) == {"acme_2"}
    assert got["acme_2"][:2] == ("00502", "99999") and 68 < got["acme_2"][2] < 70
