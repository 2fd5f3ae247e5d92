"""The permutation test of lifts, against all choices of test stores, and on made-up sales with a known effect."""

import math
from itertools import combinations

import numpy as np
import pytest

from storelift.operators import significance

RATES = "campaign_id long, period string, store_id string, avg_sales double"


def test_small_groups_compare_all_choices(spark):
    """Made-up rates: one campaign with a clear effect, one without control stores, and stores without history or arm."""
    growth = {"a": 9.0, "b": 8.0, "c": 1.0, "d": 2.0, "e": 0.0, "f": 1.0}
    rows = [(1, period, store, 10.0 + (grown if period == "campaign" else 0.0)) for store, grown in growth.items() for period in ("campaign", "history")]
    rows += [(1, "campaign", "new", 99.0), (1, "campaign", "loose", 50.0), (1, "history", "loose", 1.0), (2, "campaign", "a", 5.0), (2, "history", "a", 1.0)]
    arms = [(1, x, "test" if x in "ab" else "control") for x in growth] + [(1, "new", "test"), (2, "a", "test")]
    found = significance.judge_effects(significance.store_growth(spark.createDataFrame(rows, RATES), ["campaign_id"]),
                                       spark.createDataFrame(arms, "campaign_id long, store_id string, group_name string"), ["campaign_id"]).collect()
    effects = []
    for chosen in combinations(growth, 2):
        rest = [v for k, v in growth.items() if k not in chosen]
        effects.append(sum(growth[k] for k in chosen) / 2 - sum(rest) / len(rest))
    row, = found
    assert (row["campaign_id"], row["test_stores"], row["control_stores"]) == (1, 2, 4)
    assert row["effect"] == pytest.approx(7.5)
    assert row["p_value"] == pytest.approx(sum(abs(x) >= 7.5 - 1e-6 for x in effects) / len(effects))


@pytest.mark.parametrize("tests", [3, 16])
def test_draws_come_near_to_all_choices(monkeypatch, tests):
    rng = np.random.default_rng(1)
    growth, is_test = rng.exponential(5, 19), np.arange(19) < tests
    drawn = significance.chance_of_effect(growth, is_test)
    monkeypatch.setattr(significance, "DRAWS", 500)
    few = significance.chance_of_effect(growth, is_test)
    assert few[0] == drawn[0] and few[1] == pytest.approx(drawn[1], abs=0.08)


def test_large_groups(monkeypatch):
    rng = np.random.default_rng(2)
    growth, is_test = rng.normal(0, 1, 3000), np.arange(3000) % 3 == 0
    assert significance.chance_of_effect(growth + is_test, is_test)[1] < 0.001
    monkeypatch.setattr(significance, "DRAWN_CELLS", 100_000)
    effect, chance = significance.chance_of_effect(growth, is_test)
    deviation = growth.std() * (1 / 1000 + 1 / 2000) ** 0.5
    assert chance == pytest.approx(math.erfc(abs(effect) / deviation / 2 ** 0.5), abs=0.03)
