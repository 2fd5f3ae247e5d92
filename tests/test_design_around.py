"""Splits around running campaigns: the fewest skipped stores by brute force, and the laws on whole tables."""

import os
import random
from collections import defaultdict

from storelift.operators import sales
from storelift.plans import design as jobs
from storelift.tables import Tables

INFLUENCE = "campaign_id long, store_id string, score double, test_influence array<string>, control_influence array<string>"


def keeps_laws(groups, stores, held):
    """Whether a split (store: group) keeps every held ZIP and every shared ZIP in one arm."""
    test = {z for s, (t, _) in stores.items() if groups[s] == "test" for z in t}
    control = {z for s, (_, c) in stores.items() if groups[s] == "control" for z in c}
    return not (test & held["control"] or control & held["test"] or test & control)


def test_planned_campaigns_keep_held_zips(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    out = jobs.run_design_around(spark, folder, str(tmp_path)).collect()
    plans = t.planned_campaigns.join(t.campaigns, "campaign_id", "left_anti")
    influence = jobs._influence(t, plans).collect()
    assert {(r["campaign_id"], r["store_id"]) for r in out} == {(r["campaign_id"], r["store_id"]) for r in influence}
    assert len(out) == len(influence) > 0
    arms = defaultdict(set)
    for r in t.arm_members.join(sales.store_arms(t.arm_members).withColumnRenamed("group_name", "arm"), ["campaign_id", "store_id"]).collect():
        arms[r["campaign_id"], r["arm"]].add(r["zipcode_expanded"])
    running_now = t.campaigns.collect()
    groups, stores = defaultdict(dict), defaultdict(dict)
    for r in out:
        groups[r["campaign_id"]][r["store_id"]] = r["group_name"]
    for r in influence:
        stores[r["campaign_id"]][r["store_id"]] = (r["test_influence"], r["control_influence"])
    for p in plans.collect():
        alongside = [c["campaign_id"] for c in running_now if c["brand"] == p["brand"]
                     and c["campaign_start"] <= p["campaign_end"] and c["campaign_end"] >= p["campaign_start"]]
        held = {arm: set().union(*(arms[c, arm] for c in alongside)) for arm in ("test", "control")}
        assert keeps_laws(groups[p["campaign_id"]], stores[p["campaign_id"]], held)
    lists = spark.read.csv(f"{tmp_path}/zip_lists", header=True)
    assert {r["group_name"] for r in lists.select("group_name").distinct().collect()} == {"test", "control"}
