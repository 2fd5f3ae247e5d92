"""Streaming jobs over files the tests drop in a folder, with restarts from the checkpoint."""

import datetime as dt
import os
import tempfile
from storelift.streaming import trend as trend_stream

LINE_SCHEMA = "file_name string, line_no long, line string"


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(queries):
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()


LAKE = ("store_id string, retailer string, client string, brand string, week date, product string, product_cat string, "
        "product_sub_cat string, store_division string, sales_dollars double, sales_units double, sales_volume double, "
        "time_frame string, source_file string, loaded_at timestamp_ntz")


def _row(store, file, loaded, dollars, week=6):
    return (store, "r", "c", "b", dt.date(2024, 1, week), "p", None, None, None, dollars, 1.0, None, "weekly", file,
            dt.datetime(2024, 1, loaded))


def test_trend_stream_counts_each_row_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="storelift-test-trend-")
    src, out, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    os.makedirs(src)
    _drop(spark, [_row("s1", "f1", 8, 1.0), _row("s2", "f1", 8, 2.0)], LAKE, src, "a")
    _run(trend_stream.start_weekly_trend(spark.readStream.schema(LAKE).parquet(src + "/*"), out, ckpt))
    _drop(spark, [_row("s1", "f2", 20, 4.0), _row("s3", "f2", 20, 8.0, week=13)], LAKE, src, "b")
    _run(trend_stream.start_weekly_trend(spark.readStream.schema(LAKE).parquet(src + "/*"), out, ckpt))
    _run(trend_stream.start_weekly_trend(spark.readStream.schema(LAKE).parquet(src + "/*"), out, ckpt))
    got = sorted((r["week"].day, r["sales_dollars"], r["sales_units"], r["stores"], r["products"])
                 for r in trend_stream.read_weekly_trend(spark, out).collect())
    assert got == [(6, 7.0, 3.0, 2, 1), (13, 8.0, 1.0, 1, 1)]
