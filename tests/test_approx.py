"""Approximate KPIs stay within 5% of the exact ones and cover exactly the same groups."""

import pytest
from datasets import tables

from fleetlake.jobs import reports


@pytest.mark.parametrize("table_set", ["odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("approx, exact, key, value", [
    (reports.buses_by_region_approx, reports.buses_by_region, "region", "buses"),
    (reports.active_buses_per_minute_approx, reports.active_buses_per_minute, "minute", "buses"),
])
def test_estimates_within_five_percent(spark, table_set, approx, exact, key, value):
    folder = tables(table_set)
    est = {r[key]: r.buses_est for r in approx(spark, folder).collect()}
    true = {r[key]: r[value] for r in exact(spark, folder).collect()}
    assert set(est) == set(true)
    assert all(abs(est[k] - true[k]) <= 0.05 * true[k] for k in true)
