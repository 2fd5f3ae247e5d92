"""Joint experiment design: the laws of the split over every planned experiment, and the lists written for it."""

import os
from collections import defaultdict
from storelift.plans import design as jobs
from storelift.tables import Tables
from tests.test_brute_force import union_find


def test_planned_experiments_keep_laws(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    names = {r["campaign_id"]: (r["campaign_name"], r["test_share"]) for r in t.planned_campaigns.collect()}
    influence = jobs._influence(t, t.planned_campaigns).collect()
    out = jobs.run_joint_design(spark, folder, str(tmp_path)).collect()
    group = {(names[r["campaign_id"]][0], r["store_id"]): r["group_name"] for r in out}
    assert {(r["campaign_id"], r["store_id"]) for r in out} == {(r["campaign_id"], r["store_id"]) for r in influence}
    assert len(out) == len(influence) > 0
    assert all(group[names[r["campaign_id"]][0], r["store_id"]] == r["group_name"] for r in out)

    tests, controls, stores = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in influence:
        name = names[r["campaign_id"]][0]
        stores[name].add(r["store_id"])
        for z in r["test_influence"]:
            tests[name, z].add(r["store_id"])
        for z in r["control_influence"]:
            controls[name, z].add(r["store_id"])
    links = defaultdict(list)
    for (name, z), members in tests.items():
        for a in members:
            for b in controls[name, z]:
                assert group[name, a] == group[name, b]
                links[name].append((a, b))
    for name, members in stores.items():
        components = set(union_find(sorted(members), links[name]).values())
        assert len(components) == 1 or {group[name, s] for s in members} == {"test", "control"}

    scores = defaultdict(lambda: {"test": [], "control": []})
    for r in out:
        scores[r["campaign_id"]][r["group_name"]].append(r["score"])
    for r in out:
        a, b = scores[r["campaign_id"]]["test"], scores[r["campaign_id"]]["control"]
        ok = bool(a and b) and abs(len(a) / (len(a) + len(b)) - names[r["campaign_id"]][1]) <= 0.05 and (
            abs(sum(a) / len(a) - sum(b) / len(b)) <= 0.05 * sum(b) / len(b))
        assert r["within_tolerance"] == ok

    balance = {(r["campaign_id"], r["group_name"]): r["stores"] for r in spark.read.parquet(f"{tmp_path}/balance").collect()}
    assert balance == {(c, g): len(v) for c, arms in scores.items() for g, v in arms.items() if v}
    lists = spark.read.csv(f"{tmp_path}/zip_lists", header=True)
    assert lists.count() == lists.select("campaign_id", "retailer", "group_name", "zipcode").distinct().count() > 0
