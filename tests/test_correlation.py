"""Correlated stations and concurrent outages on small series made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from tests.test_series import DAILY, days
from wxarchive.operators import correlation


@pytest.mark.parametrize("per_block", [128, 3])  # one block, and several
def test_all_correlated_pairs_on_their_shared_days(spark, per_block):
    rng, start, n = np.random.default_rng(2), dt.date(1999, 1, 1), 900
    weather, rows, values = rng.normal(size=n), [], {}
    for k in range(9):
        own = (k % 2 * 2 - 1) * weather * (1 + k) + rng.normal(size=n) * (k + 1) * (0.2 + k / 12) + 100 * k
        own[rng.random(n) < 0.1 * (k % 4)] = np.nan
        values[f"S{k}"] = own
    values["flat"] = np.full(n, 7.0)
    values["short"] = np.where(np.arange(n) < 300, weather, np.nan)
    for name, own in values.items():
        rows += days(name, "TMAX", start, [None if np.isnan(v) else v for v in own])
    rows += rows[:50]  # repeated rows change nothing
    months = np.array([(start + dt.timedelta(i)).month for i in range(n)])
    expected = {}
    for own in values.values():
        for month in range(1, 13):
            own[months == month] -= np.nanmean(own[months == month]) if not np.isnan(own[months == month]).all() else 0
    for a in values:
        for b in values:
            both = ~np.isnan(values[a]) & ~np.isnan(values[b])
            if a < b and both.sum() >= 365 and min(np.ptp(values[a][both]), np.ptp(values[b][both])) > 1e-9:
                r = np.corrcoef(values[a][both], values[b][both])[0, 1]
                if r >= 0.7:
                    expected["TMAX", a, b] = both.sum(), pytest.approx(r, abs=1e-12)
    found = correlation.correlated_stations(spark.createDataFrame(rows, DAILY), stations_per_block=per_block).collect()
    assert len(found) == len(expected) > 5
    assert {(r.element, r.id1, r.id2): (r.shared_days, r.correlation) for r in found} == expected
    assert correlation.correlated_stations(spark.createDataFrame([], DAILY)).count() == 0
