"""Operators that avoid loops or cross joins agree with brute force on small inputs the tests build."""

import math
import random

import pytest
from storelift.operators import matching, tiers


# ---------------------------------------------------------------- tiering

def naive_tiers(values, lower_limit=0.5, upper_limit=0.5):
    """The widening loop: k = 0.10, 0.11, ... until each side's share inside its band reaches its limit."""
    present = [v for v in values if v is not None]
    m = sum(present) / len(present)
    sd = math.sqrt(sum((v - m) ** 2 for v in present) / len(present))
    if sd == 0:
        return ["High" if v is not None else "Low" for v in values]
    out = {}
    for side, limit in (("lower", lower_limit), ("upper", upper_limit)):
        members = [v for v in present if (v < m) == (side == "lower")]
        if not members:
            continue
        j = 0
        while True:
            k = 0.10 + 0.01 * j
            inside = [v for v in members if (v > m - k * sd if side == "lower" else v < m + k * sd)]
            if len(inside) >= limit * len(members):
                break
            j += 1
        out[side] = k
    labels = []
    for v in values:
        if v is None:
            labels.append("Low")
        elif v < m:
            labels.append("High" if v > m - out["lower"] * sd else "Low")
        else:
            labels.append("High" if v < m + out["upper"] * sd else "Low")
    return labels


@pytest.mark.parametrize("seed", range(6))
def test_tier_stores_matches_loop(spark, seed):
    rng = random.Random(seed)
    values = [rng.gauss(0, 10) if rng.random() > 0.1 else None for _ in range(rng.randint(3, 60))]
    values += [values[0]] if values[0] is not None else []
    limits = (rng.choice([0.3, 0.5, 0.8, 1.0]), rng.choice([0.2, 0.5, 1.0]))
    rows = [(1, f"s{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "campaign_id long, store_id string, lift double")
    got = {r["store_id"]: r["performance"] for r in tiers.tier_stores(df, *limits).collect()}
    expected = naive_tiers(values, *limits)
    assert [got[f"s{i:03d}"] for i in range(len(values))] == expected


def test_tier_stores_constant_lift_is_high(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (1, "b", 5.0), (1, "c", None)], "campaign_id long, store_id string, lift double")
    got = {r["store_id"]: r["performance"] for r in tiers.tier_stores(df).collect()}
    assert got == {"a": "High", "b": "High", "c": "Low"}


def test_tier_stores_symmetric_share(spark):
    rng = random.Random(3)
    rows = [(1, f"s{i}", rng.uniform(-50, 50)) for i in range(41)]
    out = tiers.tier_stores_symmetric(spark.createDataFrame(rows, "campaign_id long, store_id string, lift double"))
    highs = out.filter("performance = 'High'").count()
    assert highs >= 0.5 * 41
    width = out.first()["half_width"]
    m = sum(v for _, _, v in rows) / 41
    assert all((abs(v - m) < width) == (r == "High") for (_, s, v), r in
               zip(rows, [dict((x["store_id"], x["performance"]) for x in out.collect())[s] for _, s, _ in rows]))


# ---------------------------------------------------------------- radius join


def test_expansion_has_no_cartesian_product(spark, data_root, capsys):
    import os

    from storelift.plans import geography
    geography.expand_stores_to_zips(spark, os.path.join(data_root, "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan and "Join" in plan


# ---------------------------------------------------------------- similarity matching

def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_similar_pairs_equals_all_pairs(spark):
    rng = random.Random(5)
    alphabet = "abcdeé ñ-"
    base = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14))) for _ in range(30)]
    values = base + ["".join(c if rng.random() > 0.2 else rng.choice(alphabet) for c in w) for w in base[:15]] + ["x"]
    vocab = base[5:] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(2, 12))) for _ in range(20)]
    for threshold in (70.0, 50.0):
        got = {(r["value"], r["candidate"]) for r in matching.similar_pairs(
            spark.createDataFrame([(v,) for v in values], "value string"),
            spark.createDataFrame([(v,) for v in vocab], "candidate string"), threshold).collect()}
        expected = {(a, b) for a in set(values) for b in set(vocab) if a and b
                    and 100 * (1 - _lev(a, b) / max(len(a), len(b))) > threshold}
        assert got == expected and expected


# ---------------------------------------------------------------- conflict components and assignment

def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def _influence(spark, rows):
    return spark.createDataFrame(rows, "campaign_id long, store_id string, score double, test_influence array<string>, "
                                       "control_influence array<string>")
