"""Literal cases: averaging strategies, names, ids, ZIPs, dates, regexes and SQL staging."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelift.functions import dates as D
from storelift.functions.text import replace_pattern, standard_column_name, standard_zip
from storelift.operators import columns, sql, stats, stores

WEEKS = [dt.date(2024, 1, 6) + dt.timedelta(days=7 * i) for i in range(8)]

# Sparse weekly sales: store, week number (1-based), product, dollars.
SPARSE = [("id_1", 1, "p1", 5.0), ("id_1", 1, "p2", 5.0), ("id_1", 2, "p1", 10.0), ("id_1", 3, "p1", 5.0),
          ("id_1", 3, "p3", 5.0), ("id_1", 4, "p3", 10.0), ("id_1", 5, "p3", 10.0), ("id_2", 6, "p3", 10.0),
          ("id_2", 7, "p3", 10.0), ("id_2", 8, "p3", 10.0)]


@pytest.fixture(scope="module")
def sparse(spark):
    rows = [(s, WEEKS[w - 1], p, v) for s, w, p, v in SPARSE]
    return spark.createDataFrame(rows, "store_id string, week date, product string, sales_dollars double")


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_average_sales_counts_only_weeks_present(sparse):
    assert _by(stats.average_sales(sparse, "store_id"), "store_id", "avg_sales") == {"id_1": 10.0, "id_2": 10.0}


def test_average_sales_all_weeks(sparse):
    got = _by(stats.average_sales_all_weeks(sparse, "product"), "product", "avg_sales")
    assert got == pytest.approx({"p1": 2.5, "p2": 0.625, "p3": 6.875})


def test_average_sales_since_launch(sparse):
    got = _by(stats.average_sales_since_launch(sparse, "product"), "product", "avg_sales")
    assert got == pytest.approx({"p1": 2.5, "p2": 0.625, "p3": 55 / 6})


def test_total_sales_and_mean(sparse):
    out = stats.total_sales(sparse, "store_id").collect()
    assert {r["store_id"]: r["total_sales"] for r in out} == {"id_1": 50.0, "id_2": 30.0}
    assert {r["mean_total"] for r in out} == {40.0}


def test_fill_missing_weeks_equals_all_weeks_average(sparse):
    filled = stats.fill_missing_weeks(sparse, "product")
    assert filled.filter("filled").count() == 8 * 3 - len({(p, w) for _, w, p, _ in SPARSE})
    per = filled.groupBy("product").agg(F.sum("sales_dollars").alias("s"), F.countDistinct("week").alias("w"))
    averages = {r["product"]: r["s"] / r["w"] for r in per.collect()}
    assert averages == pytest.approx({"p1": 2.5, "p2": 0.625, "p3": 6.875})


def test_average_population(spark):
    rows = [(1, f"s{i}", "95124", 40000) for i in range(5)] + [(1, f"t{i}", "95125", 50000) for i in range(4)]
    df = spark.createDataFrame(rows, "campaign_id long, store_id string, zipcode string, population_count int")
    by_zip = stats.average_population(df, key="zipcode").collect()
    assert {r["mean_across_stores"] for r in by_zip} == {45000.0}
    by_store = stats.average_population(df.withColumn("store_id", F.lit("all")), key="store_id").first()
    assert by_store["avg_population"] == pytest.approx(400000 / 9)


def test_standard_column_names():
    names = ["Store ID", "Banner", "STO_Address", "Zip", "zipcode_expanded", "Week", "Dollar Sales"]
    assert [standard_column_name(n) for n in names] == [
        "store_id", "store_banner", "address", "zipcode", "zipcode_expanded", "week", "sales_dollars"]
    assert standard_column_name("  Unit Sales 4 Weeks ") == "sales_units"
    assert standard_column_name("Zip Code") == "zipcode"


def test_standardize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Zip` int, `zip_code` int")
    with pytest.raises(ValueError):
        columns.standardize_names(df)


def test_store_ids_take_banner_prefix(spark):
    df = spark.createDataFrame([("1", "Acme"), ("bolt_3", "Bolt"), (" Bolt 4 ", "BOLT "), ("7", "Acme")],
                               "store_id string, store_banner string")
    good, bad = stores.standardize_stores(df.withColumn("store_address", F.lit(None).cast("string"))
                                          .withColumn("city", F.lit("c")).withColumn("state", F.lit("s"))
                                          .withColumn("zipcode", F.lit("501")).withColumn("latitude", F.lit(1.0))
                                          .withColumn("longitude", F.lit(1.0)).withColumn("url", F.lit(None).cast("string")))
    assert sorted(r["store_id"] for r in good.collect()) == ["acme_1", "acme_7", "bolt_3", "bolt_4"]
    assert bad.count() == 0
    clash = spark.createDataFrame([("bolt_5", "Acme"), ("1", "Bolt")], "store_id string, store_banner string")
    marked = stores.with_standard_ids(clash).collect()
    assert [r["_reject"] for r in sorted(marked, key=lambda r: r["store_id"])] == [False, True]


@pytest.mark.parametrize("raw,expected", [("501", "00501"), ("1001", "01001"), ("501-1234", "00501"),
                                          ("100011234", "10001"), ("1234.0", "01234"), (None, None)])
def test_standard_zip(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "z string")
    assert df.select(standard_zip("z").alias("o")).first()["o"] == expected


def test_back_reference_replacement(spark):
    df = spark.createDataFrame([("2022.30",)], "t string")
    assert df.select(replace_pattern(F.col("t"), r"(\d{4}).*", r"\1").alias("o")).first()["o"] == "2022"


def test_week_bounds_for_every_weekday(spark):
    df = spark.createDataFrame([(dt.date(2021, 10, 20),)], "d date")
    starts = [df.select(D.week_start("d", day).alias("o")).first()["o"].day for day in
              ("mon", "tue", "wed", "thu", "fri", "sat", "sun")]
    ends = [df.select(D.week_end("d", day).alias("o")).first()["o"].day for day in
            ("mon", "tue", "wed", "thu", "fri", "sat", "sun")]
    assert starts == [18, 19, 20, 14, 15, 16, 17]
    assert ends == [25, 26, 20, 21, 22, 23, 24]


def test_first_weekday_of_month(spark):
    df = spark.createDataFrame([(2019,)], "y int")
    assert df.select(D.first_weekday_of_month(F.col("y"), 8, "wed").alias("o")).first()["o"] == dt.date(2019, 8, 7)


def test_fiscal_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),), (dt.date(2024, 2, 3),)], "d date")
    fy, fw, end = D.fiscal_columns("d")
    got = {r["d"]: (r["y"], r["w"], r["e"]) for r in df.select("d", fy.alias("y"), fw.alias("w"), end.alias("e")).collect()}
    assert got[dt.date(2024, 2, 10)] == (2024, 1, dt.date(2024, 2, 10))
    assert got[dt.date(2024, 2, 3)] == (2023, 52, dt.date(2024, 2, 3))


def test_strftime_formats_accept_unpadded_fields(spark):
    df = spark.createDataFrame([("8/2/2021",), ("11/04/2023",), ("Nov 11, 2023",)], "t string")
    got = [r["o"] for r in df.select(F.coalesce(D.parse_date("t", "%m/%d/%Y"), D.parse_date("t", "%b %d, %Y"))
                                     .alias("o")).collect()]
    assert got == [dt.date(2021, 8, 2), dt.date(2023, 11, 4), dt.date(2023, 11, 11)]


def test_query_frames_with_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "1_b2")], "c1 long, c2 string")
    out = sql.query_frames(spark, "SELECT * FROM t WHERE c2 NOT LIKE :p", {"t": df}, {"p": "%b%"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (3, "c")]


def test_stage_tables_modes(spark):
    t1 = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "c1 long, c2 string")
    t2 = spark.createDataFrame([(4, "a"), (5, "b"), (6, "c")], "c3 long, c2 string")
    sql.stage_table(spark, "fixture_t1", t1, "replace")
    sql.stage_table(spark, "fixture_t2", t2, "replace")
    with pytest.raises(ValueError):
        sql.stage_table(spark, "fixture_t1", t1, "fail")
    joined = spark.sql("SELECT t1.c1, t1.c2, t2.c3 FROM fixture_t1 t1 JOIN fixture_t2 t2 USING (c2)")
    assert sorted(tuple(r) for r in joined.collect()) == [(1, "a", 4), (2, "b", 5), (3, "c", 6)]
    assert sql.stage_table(spark, "fixture_t1", t1, "append").count() == 6


def test_split_column_pads_and_rejects_extra(spark):
    df = spark.createDataFrame([("a:b",), ("c",)], "x string")
    out = columns.split_column(df, "x", ["p", "q"]).collect()
    assert sorted((r["p"], r["q"]) for r in out) == [("a", "b"), ("c", None)]
    with pytest.raises(Exception):
        columns.split_column(spark.createDataFrame([("a:b:c",)], "x string"), "x", ["p", "q"]).collect()


def test_cast_columns(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "col1 long, col2 long, col3 double")
    assert dict(columns.cast_columns(df, "string").dtypes) == {"col1": "string", "col2": "string", "col3": "string"}
    assert dict(columns.cast_columns(df, {"col1": "double", "col2": "string"}).dtypes)["col1"] == "double"


def test_include_and_exclude_values(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "p string, n int")
    assert columns.include_values(df, {"p": ["a"]}).count() == 1
    assert columns.include_values(df, {"p": []}).count() == 0
    assert sorted(r["n"] for r in columns.exclude_values(df, {"p": ["a"]}).collect()) == [2, 3]
    with pytest.raises(KeyError):
        columns.include_values(df, {"weeks": ["x"]})


def test_union_tables_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2,)], "n int")
    assert sorted((r["n"], r["s"]) for r in columns.union_tables([a, b]).collect()) == [(1, "x"), (2, None)]
