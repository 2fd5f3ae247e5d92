"""Store lifts against numbers worked out by hand."""

import pytest

from storelift.operators import lift

# Campaign 1: the control arm grows from a mean of 150 to 170 among stores with both periods, and sells 170 on average with the new store.
SALES = {"c1": (100, 110), "c2": (200, 230), "c_new": (None, 170), "t1": (170, 187), "t_new": (None, 85), "t_closed": (50, None), "no_arm": (10, 99)}


@pytest.fixture(scope="module")
def inputs(spark):
    rates = [(1, store, period, float(rate), 10.0 * rate) for store, both in SALES.items() for period, rate in zip(("history", "campaign"), both) if rate is not None]
    # Campaign 2 has no control arm, and campaign 3 a control arm that did not change.
    rates += [(2, "t1", "history", 50.0, 500.0), (2, "t1", "campaign", 60.0, 600.0)]
    rates += [(3, store, period, 40.0, 400.0) for store in ("c1", "t1") for period in ("history", "campaign")]
    arms = [(1, s, "control" if s[0] == "c" else "test") for s in SALES if s != "no_arm"] + [(2, "t1", "test"), (3, "c1", "control"), (3, "t1", "test")]
    return (spark.createDataFrame(rates, "campaign_id int, store_id string, period string, avg_sales double, total_sales double"),
            spark.createDataFrame(arms, "campaign_id int, store_id string, group_name string"))


@pytest.mark.parametrize("measure, expected", [
    # (17 - 20) / 20: the store grew by 17, the control arm by 20.
    (lift.incremental_lift, {(1, "t1"): -15.0, (2, "t1"): None, (3, "t1"): None}),
    # 187 and 85 against 170.
    (lift.running_rate_lift, {(1, "t1"): 10.0, (1, "t_new"): -50.0, (2, "t1"): None, (3, "t1"): 0.0}),
    (lift.historical_lift, {(1, "t1"): 10.0, (2, "t1"): 20.0, (3, "t1"): 0.0}),
])
def test_store_lifts(inputs, measure, expected):
    found = {(row["campaign_id"], row["store_id"]): row["lift"] for row in measure(*inputs).collect()}
    assert found == {store: value if value is None else pytest.approx(value) for store, value in expected.items()}
