"""Ranked splits and arm blocks of planned campaigns, against plain Python versions over the same influence sets."""

import os
from collections import defaultdict

from pyspark.sql import functions as F
from storelift.plans import design as jobs
from storelift.tables import Tables
from tests.test_brute_force import union_find


def influence_of(spark, folder, **settings):
    t = Tables(spark, folder)
    plans = t.planned_campaigns.withColumns({name: F.lit(value) for name, value in settings.items()})
    return jobs._influence(t, plans).collect()


def ties_of(rows, key=lambda row: row["campaign_id"]):
    tests, controls, links = defaultdict(set), defaultdict(set), defaultdict(list)
    for row in rows:
        for zipcode in row["test_influence"]:
            tests[key(row), zipcode].add(row["store_id"])
        for zipcode in row["control_influence"]:
            controls[key(row), zipcode].add(row["store_id"])
    for (campaign, zipcode), near in tests.items():
        links[campaign] += [(a, b, zipcode) for a in near for b in controls[campaign, zipcode] if a != b]
    return links


def test_candidates_equal_separate_runs(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    ranked = jobs.run_candidate_splits(spark, folder, str(tmp_path)).collect()
    written = spark.read.parquet(f"{tmp_path}/assignments")
    assert written.count() == sum(row["stores"] for row in ranked)
    places = defaultdict(list)
    for test_radius, control_radius in ((2, 5), (2, 10), (5, 5), (5, 10)):
        rows = influence_of(spark, folder, test_radius=test_radius, control_radius=control_radius)
        stores, scores = defaultdict(list), {}
        for row in rows:
            stores[row["campaign_id"]].append(row["store_id"])
            scores[row["campaign_id"], row["store_id"]] = row["score"]
        links = ties_of(rows)
        for row in ranked:
            if (row["test_radius"], row["control_radius"]) != (test_radius, control_radius):
                continue
            plan = row["plan"]
            label = union_find(sorted(stores[plan]), [(a, b) for a, b, _ in links[plan]])
            members = defaultdict(list)
            for store, root in label.items():
                members[root].append(store)
            components = {min(x): x for x in members.values()}
            assert (row["stores"], row["components"]) == (len(stores[plan]), len(components))
            assert row["largest_component"] == max(map(len, components.values()))
            test = [s for c in row["test_components"] for s in components[c]]
            control = [s for s in stores[plan] if s not in test]
            assert row["test_stores"] == len(test) and (len(components) == 1 or (test and control))
            means = [sum(scores[plan, s] for s in x) / len(x) if x else None for x in (test, control)]
            for found, mean in zip((row["test_mean"], row["control_mean"]), means):
                assert (found is None) == (mean is None) and (mean is None or abs(found - mean) < 1e-6)
            gap = abs(len(test) / len(stores[plan]) - row["test_share"])
            ok = None not in means and gap <= 0.05 + 1e-12 and abs(means[0] - means[1]) <= 0.05 * means[1]
            assert row["within_tolerance"] == ok
            places[plan].append((row["place"], not ok, gap))
    for rows in places.values():
        rows.sort()
        assert [place for place, _, _ in rows] == list(range(1, len(rows) + 1))
        assert all((a[1], a[2]) <= (b[1], b[2] + 1e-9) for a, b in zip(rows, rows[1:]))


def test_blocks_at_every_radius(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.arm_blocks_by_radius(spark, folder).collect()
    widest = {r["campaign_id"]: r["control_radius"] for r in Tables(spark, folder).planned_campaigns.collect()}
    stores, joined = defaultdict(list), 0
    for row in rows:
        stores[row["campaign_id"]].append(row["store_id"])
    expected = {}
    for radius in range(1, max(widest.values()) + 1):
        links = ties_of(influence_of(spark, folder, test_radius=radius))
        for campaign, members in stores.items():
            if radius > widest[campaign]:
                continue
            ties = links[campaign]
            block = union_find(sorted(members), [(a, b) for a, b, _ in ties])
            smallest = {}
            for store in sorted(members):
                smallest.setdefault(block[store], store)
            shown = [r for r in rows if r["campaign_id"] == campaign and r["radius"] is not None and r["radius"] <= radius]
            assert all((r["near_store_id"], r["far_store_id"], r["zipcode"]) in set(ties) for r in shown)
            again = union_find(sorted(members), [(r["near_store_id"], r["far_store_id"]) for r in shown])
            assert len(set(again.values())) == len(set(block.values())) == len(members) - len(shown)
            for store in members:
                if smallest[block[store]] < store:
                    expected.setdefault((campaign, store), (radius, smallest[block[store]]))
    for row in rows:
        assert (row["radius"], row["block"]) == expected.get((row["campaign_id"], row["store_id"]), (None, None))
        joined += row["radius"] is not None
    assert joined > 0
