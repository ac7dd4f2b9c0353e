"""Stations whose daily temperatures vary together.

All pairs of stations have to be compared, each on the days that both reported. Sums over shared
days are products of matrices, so blocks of stations are multiplied inside Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.operators.blocks import block_pairs, compact_series, places_and_values
from wxarchive.operators.series import day_values

RESULT = "element string, id1 string, id2 string, shared_days long, correlation double"


def _anomalies(group: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The days of each series, and its values less its own mean for the calendar month over all years."""
    days, anomalies = [], []
    for (own, values), usual in zip(places_and_values(group), group["usual"], strict=True):
        months = own.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12
        days.append(own)
        anomalies.append(values - usual.values.to_numpy()[months])
    return days, anomalies


def _matrices(days: list, anomalies: list, first: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    values, there = np.zeros((len(days), length)), np.zeros((len(days), length))
    for row, (own, found) in enumerate(zip(days, anomalies, strict=True)):
        values[row, own - first], there[row, own - first] = found, 1
    return values, there


def _correlated(min_shared: int, min_correlation: float):
    def pairs(group: pa.Table) -> Iterator[tuple]:
        ids, side = group["station_id"].to_pylist(), group["side"].to_numpy()
        days, anomalies = _anomalies(group)
        first = min(x.min() for x in days)
        x, m = _matrices(days, anomalies, first, max(x.max() for x in days) - first + 1)
        a = np.flatnonzero(side != 1)
        b = np.flatnonzero(side != 0)
        n = m[a] @ m[b].T
        sums, others = x[a] @ m[b].T, m[a] @ x[b].T
        squares, other_squares = x[a] ** 2 @ m[b].T, m[a] @ (x[b] ** 2).T
        shared = np.maximum(n, 1)
        spread = (squares - sums**2 / shared) * (other_squares - others**2 / shared)
        covariance = x[a] @ x[b].T - sums * others / shared
        # These sums round a little, so what comes near the limit is computed once more.
        likely = (n >= min_shared) & (covariance >= (min_correlation - 1e-6) * np.sqrt(np.maximum(spread, 0)))
        for i, j in zip(*np.nonzero(likely), strict=True):
            one, two = a[i], b[j]
            if ids[one] == ids[two] or (ids[one] > ids[two] and side[one] == 2):
                continue
            both = (m[one] * m[two]) > 0
            u, v = x[one, both], x[two, both]
            u, v = u - u.mean(), v - v.mean()
            if min(np.abs(u).max(), np.abs(v).max()) > 1e-9:
                r = float(u @ v / np.sqrt((u @ u) * (v @ v)))
                if r >= min_correlation:
                    yield *sorted((ids[one], ids[two])), int(both.sum()), min(r, 1.0)

    def found(group: pa.Table) -> pa.Table:
        rows = list(pairs(group))
        id1, id2, n, r = zip(*rows, strict=True) if rows else ([], [], [], [])
        element = [group["element"][0].as_py()] * len(rows)
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.float64()]
        columns = [pa.array(c, k) for c, k in zip((element, id1, id2, n, r), kinds, strict=True)]
        return pa.table(columns, ["element", "id1", "id2", "shared_days", "correlation"])

    return found


def correlated_stations(daily: DataFrame, min_shared: int = 365, min_correlation: float = 0.7, stations_per_block: int = 256) -> DataFrame:
    """Pairs of stations (``id1`` < ``id2``) whose daily anomalies correlate by at least ``min_correlation``
    over at least ``min_shared`` days that both reported, per element.

    A task holds at most about twice ``stations_per_block`` series. Values are moved as they were reported,
    with twelve means a series, because they take far less room than anomalies. A pair with constant
    anomalies on its shared days has no correlation and no row.
    """
    keys, month = ["station_id", "element"], F.month("obs_date").alias("month")
    monthly = day_values(daily).groupBy(*keys, month).agg(
        F.avg("value").alias("usual"), F.collect_list(F.struct(F.unix_date("obs_date").alias("place"), "value")).alias("listed")
    )
    usual = [F.coalesce(F.max(F.when(F.col("month") == m, F.col("usual"))), F.lit(0.0)) for m in range(1, 13)]
    series = monthly.groupBy(*keys).agg(F.array(*usual).alias("usual"), F.sort_array(F.flatten(F.collect_list("listed"))).alias("listed"))
    series = series.where(F.size("listed") >= min_shared).select(*keys, "usual", *compact_series(F.col("listed"))).checkpoint()
    return block_pairs(series, ["element"], stations_per_block).applyInArrow(_correlated(min_shared, min_correlation), RESULT)
