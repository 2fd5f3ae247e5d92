"""Results do not depend on how many shuffle partitions the session uses."""

import os

from storelift.plans import campaigns, design, lake


def _value(v):
    # Sums of doubles may differ in the last bits with the combination order; compare 12 significant digits.
    return f"{v:.12g}" if isinstance(v, float) else str(v)


def _rows(df):
    return sorted(tuple(_value(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    jobs = (campaigns.weekly_lift, campaigns.store_weekly_rate, design.assign_groups, lake.top_products,
            lake.lake_quality_report)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [_rows(job(spark, folder)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for job, a, b in zip(jobs, results["3"], results["11"]):
        assert a == b, job.__name__
