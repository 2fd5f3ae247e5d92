"""Whether test stores outgrew control stores by more than chance: a permutation test for each group of stores."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.session import ship_package

# Choices of test stores that are compared: all if there are no more than this, else so many random ones.
DRAWS = 10_000
DRAWN_CELLS = 1 << 21
# Effects that differ by less than this are equal.
SAME_EFFECT = 1e-6


def store_growth(rates: DataFrame, keys: list[str]) -> DataFrame:
    """How much each store's weekly rate grew from history to campaign; stores without either are left out."""
    def rate(period: str):
        return F.max(F.when(F.col("period") == period, F.col("avg_sales")))

    grown = rates.groupBy(*keys, "store_id").agg((rate("campaign") - rate("history")).alias("growth"))
    return grown.where("growth IS NOT NULL")


def chance_of_effect(growth: np.ndarray, is_test: np.ndarray) -> tuple[float, float]:
    """The arms' difference in mean growth, and the share of all choices of test stores that differ at least as much."""
    n, m, total = len(growth), int(is_test.sum()), growth.sum()

    def effect(of_test: np.ndarray) -> np.ndarray:
        return of_test / m - (total - of_test) / (n - m)

    found = float(effect(growth[is_test].sum()))
    least = abs(found) - SAME_EFFECT
    if math.comb(n, m) <= DRAWS:
        sums = growth[np.array(list(combinations(range(n), m)))].sum(axis=1)
        return found, float((np.abs(effect(sums)) >= least).mean())
    # The smaller arm is drawn, and the seed is fixed, so a run can be repeated.
    rng, drawn, hits = np.random.default_rng(n), min(m, n - m), 1
    for lo in range(0, DRAWS, max(1, DRAWN_CELLS // n)):
        size = min(max(1, DRAWN_CELLS // n), DRAWS - lo)
        chosen = np.argpartition(rng.random((size, n), dtype=np.float32), drawn - 1, axis=1)[:, :drawn]
        sums = growth[chosen].sum(axis=1)
        hits += int((np.abs(effect(sums if drawn == m else total - sums)) >= least).sum())
    return found, hits / (DRAWS + 1)


def judge_effects(growth: DataFrame, arms: DataFrame, keys: list[str]) -> DataFrame:
    """Effect and p-value of each group of stores in which both arms have some; stores in neither arm are left out.

    A group holds one row for each store of a campaign, so it fits in a task.
    """
    ship_package(growth.sparkSession)
    # A store's arms are listed, so that growth that lies by store is not moved to meet them.
    listed = arms.where("campaign_id IS NOT NULL").groupBy("store_id").agg(F.map_from_entries(F.collect_list(F.struct("campaign_id", "group_name"))).alias("_arms"))
    rows = growth.join(listed, "store_id").withColumn("group_name", F.col("_arms")[F.col("campaign_id")]).where("group_name IS NOT NULL").drop("_arms")
    schema = ", ".join(f"{x} {rows.schema[x].dataType.simpleString()}" for x in keys)

    def judge(stores: pa.Table) -> pa.Table:
        # In a fixed order, so that the draws don't depend on how the rows arrived.
        stores = stores.sort_by("store_id")
        is_test = np.array([x == "test" for x in stores["group_name"].to_pylist()])
        kept = stores.select(keys).slice(0, 1 if 0 < is_test.sum() < len(is_test) else 0)
        effect, chance = chance_of_effect(stores["growth"].to_numpy(), is_test) if len(kept) else (0.0, 0.0)
        numbers = {"test_stores": int(is_test.sum()), "control_stores": int((~is_test).sum()), "effect": effect, "p_value": chance}
        for name, value in numbers.items():
            kept = kept.append_column(name, pa.array([value] * len(kept), pa.float64() if isinstance(value, float) else pa.int64()))
        return kept

    return rows.groupBy(*keys).applyInArrow(judge, f"{schema}, test_stores long, control_stores long, effect double, p_value double")
