"""Tick, keyed-state and lookup jobs against DuckDB reference SQL at sf0.01."""

import pytest

from ripple.plans import fruit
from tests.oracle import assert_same, data_dir, duck


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


def test_lookups_beyond_the_broadcast_limit(spark, con, monkeypatch):
    import ripple.plans.fruit as fruit_plans

    # Treat every dimension as too large to ship, so the shuffle forms run.
    monkeypatch.setattr(fruit_plans, "broadcast_if_small", lambda dim: dim)
    base = data_dir("sf0.01")
    assert assert_same(fruit.cost_suffix_lookup(spark, base), con, fruit.COST_SUFFIX_LOOKUP_SQL)
    assert assert_same(fruit.cost_parameter_lookup(spark, base), con,
                       fruit.COST_PARAMETER_LOOKUP_SQL)
    assert assert_same(fruit.cost_broadcast(spark, base), con, fruit.COST_BROADCAST_SQL)
