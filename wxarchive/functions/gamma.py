"""The gamma distribution on the normal scale, which Spark has no functions for."""

from __future__ import annotations

from math import lgamma
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gamma_probability(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution with scale 1 that lies below ``x`` (0 or more).

    Below shape + 1 by the power series, above by the continued fraction of the upper tail;
    each converges fast on its side.
    """
    out = np.zeros(len(x))
    factor = np.exp(shape * np.log(np.where(x > 0, x, 1.0)) - x - np.array([lgamma(a) for a in shape]))
    low = (x > 0) & (x < shape + 1)
    a, term = shape[low], 1 / shape[low]
    total, n = term.copy(), 0
    while (term > total * 1e-16).any():
        n += 1
        term = term * x[low] / (a + n)
        total += term
    out[low] = factor[low] * total
    high = x >= shape + 1
    a, b = shape[high], x[high] + 1 - shape[high]
    c, d = np.full(len(a), 1e300), 1 / b
    tail, change, n = d.copy(), np.full(len(a), 2.0), 0
    while (np.abs(change - 1) > 1e-15).any() and n < 100_000:
        n += 1
        step = n * (a - n)
        b = b + 2
        d, c = 1 / (step * d + b), b + step / c
        change = c * d
        tail *= change
    out[high] = 1 - factor[high] * tail
    return np.clip(out, 0, 1)


@F.pandas_udf(T.DoubleType())
def standardized_gamma(x: pd.Series, shape: pd.Series, zeros: pd.Series) -> pd.Series:
    """The standard normal quantile, cut to -3 and 3, of ``x`` in a gamma distribution with scale
    1 that is mixed with a share ``zeros`` of zeros. Null where ``shape`` is."""
    out = pd.Series(np.nan, index=x.index, dtype="float64")
    known = shape.notna()
    q = zeros[known].to_numpy()
    p = q + (1 - q) * gamma_probability(x[known].to_numpy(), shape[known].to_numpy())
    normal = NormalDist()
    least, most = normal.cdf(-3), normal.cdf(3)
    out[known] = [-3.0 if v <= least else 3.0 if v >= most else normal.inv_cdf(v) for v in p]
    return out.astype("Float64").mask(~known)
