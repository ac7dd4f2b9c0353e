"""Operators over long daily series, on small series made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from wxarchive.functions.gamma import gamma_probability

DAILY = "station_id string, obs_date date, element string, value double"


def days(station, element, start, values):
    return [(station, start + dt.timedelta(i), element, None if v is None else float(v)) for i, v in enumerate(values)]


def test_gamma_probability_equals_closed_forms():
    x = np.array([0.0, 1e-3, 0.5, 2.0, 9.0, 40.0])
    ones = np.ones(len(x))
    assert np.allclose(gamma_probability(x, ones), 1 - np.exp(-x), atol=1e-13)
    assert np.allclose(gamma_probability(x, ones / 2), [math.erf(math.sqrt(v)) for v in x], atol=1e-13)
    erlang = [1 - math.exp(-v) * sum(v**k / math.factorial(k) for k in range(30)) for v in x]
    assert np.allclose(gamma_probability(x, ones * 30), erlang, atol=1e-12)
