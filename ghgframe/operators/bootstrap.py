"""Percentile-bootstrap band of a group mean, reproducible from a seed.

The band of a facility's daily mean is estimated from ``replicates`` resamples
of that day's readings.  One day of one facility holds one reading per
reporting unit, so the values of a group are bounded by the facility's unit
count, not by the data size.  Each group's values are gathered into a sorted
array by a partially aggregated ``groupBy`` and the resampling runs in an
Arrow-batched pandas UDF with NumPy, many groups per array operation.  Each
draw is a hash of ``(seed, facility_id, day, replicate, draw)``, so a rerun, a
retried task or a different partitioning gives the same band.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BAND = StructType([StructField("lower", DoubleType()), StructField("upper", DoubleType())])


_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Arrays of this many numbers stay in a core's cache.
DRAWS_AT_ONCE = 25_000


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a well-spread 64-bit hash of each value."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def _exact_moments(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: the values' mean, and standard deviation and skewness of the mean of n draws."""
    n = matrix.shape[1]
    centre = matrix.mean(axis=1)
    off = matrix - centre[:, None]
    spread = np.sqrt((off ** 2).mean(axis=1))
    scale = np.where(spread > 0, spread, 1.0)
    skew = ((off / scale[:, None]) ** 3).mean(axis=1) / np.sqrt(n)
    return centre, spread / np.sqrt(n), skew


def _calibrated_quantiles(matrix: np.ndarray, means: np.ndarray, levels: list[float]
                          ) -> list[np.ndarray]:
    """Quantiles of each row's resampled ``means``, weighted to have the exact moments.

    The first three moments of a bootstrap mean follow from the values, so the resamples
    are weighted (by regression on powers of the standardised mean) until theirs agree.
    That removes most of the noise that plain resampling leaves in the tails.
    """
    centre, deviation, skew = _exact_moments(matrix)
    scale = np.where(deviation > 0, deviation, 1.0)
    ordered = np.sort(means, axis=1)
    z = (ordered - centre[:, None]) / scale[:, None]
    square = z * z
    powers = np.stack([np.ones_like(z), z, square, square * z], axis=1)
    exact = np.stack([np.ones_like(skew), np.zeros_like(skew), np.ones_like(skew), skew], axis=1)
    gram = powers @ powers.transpose(0, 2, 1)
    factors = np.linalg.pinv(gram, hermitian=True) @ exact[:, :, None]
    below = np.cumsum((factors.transpose(0, 2, 1) @ powers)[:, 0], axis=1)
    last = means.shape[1] - 1
    found = []
    for level in levels:
        reached = below >= level
        place = np.where(reached.any(axis=1), reached.argmax(axis=1), last)
        found.append(np.where(deviation > 0, np.take_along_axis(
            ordered, place[:, None], axis=1)[:, 0], centre))
    return found


def _resampled_means(matrix: np.ndarray, base: np.ndarray, replicates: int) -> np.ndarray:
    """Means of ``replicates`` resamples of each row, added up draw by draw, at most
    DRAWS_AT_ONCE at a time (or one for each row, if there are more rows)."""
    rows, n = matrix.shape
    size, starts = np.uint64(n), np.arange(rows)[:, None] * n
    means = np.empty((rows, replicates))
    step = max(1, DRAWS_AT_ONCE // rows)
    for first in range(0, replicates, step):
        number = np.arange(first, min(first + step, replicates), dtype=np.uint64)
        total = np.zeros((rows, len(number)))
        for nth in range(n):
            draw = (number * size + np.uint64(nth)) * _GOLDEN
            h = _mix(base[:, None] ^ draw[None, :])
            h -= h // size * size       # the remainder; dividing by one number is much faster
            total += matrix.take(h.astype(np.int64) + starts)
        means[:, first:first + step] = total / n
    return means


def _bands(values: list[np.ndarray], keys: np.ndarray, days: np.ndarray, seed: int,
           replicates: int, level: float) -> tuple[np.ndarray, np.ndarray]:
    """Bootstrap bands of many groups at once.

    Draw ``j`` of replicate ``r`` of a group picks index
    ``hash(seed, key, day, r, j) mod n``: the same group always gets the same
    draws, whatever batch or task it is computed in.  Groups of equal size are
    stacked into one matrix and resampled together.
    """
    lower = np.empty(len(values))
    upper = np.empty(len(values))
    sizes = np.array([len(v) for v in values])
    tail = (1.0 - level) / 2.0
    with np.errstate(over="ignore"):
        base = _mix(_mix(np.uint64(seed) ^ keys.astype(np.uint64)) ^ days.astype(np.uint64))
        for n in np.unique(sizes):
            rows = np.nonzero(sizes == n)[0]
            if n == 1:
                lower[rows] = upper[rows] = [values[i][0] for i in rows]
                continue
            step = max(1, DRAWS_AT_ONCE // max(replicates, n))
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                matrix = np.stack([values[i] for i in part])
                means = _resampled_means(matrix, base[part], replicates)
                lower[part], upper[part] = _calibrated_quantiles(matrix, means,
                                                                 [tail, 1.0 - tail])
    return lower, upper


def band_udf(seed: int, replicates: int, level: float):
    @F.pandas_udf(BAND)
    def band(values: pd.Series, key: pd.Series, day: pd.Series) -> pd.DataFrame:
        arrays = [np.asarray(v, dtype=float) for v in values]
        lo, hi = _bands(arrays, key.to_numpy(dtype=np.int64), day.to_numpy(dtype=np.int64),
                        seed, replicates, level)
        return pd.DataFrame({"lower": lo, "upper": hi})
    return band


def mean_band(df: DataFrame, key: str, day: str, value: str, seed: int = 20240101,
              replicates: int = 1000, level: float = 0.95) -> DataFrame:
    """Per ``(key, day)``: n, the exact mean and the bootstrap band of the mean.

    Null values are ignored; groups with no value are absent.
    """
    day_number: Column = F.unix_date(F.col(day))
    groups = (df.where(F.col(value).isNotNull())
              .groupBy(key, day)
              .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_emissions"),
                   F.array_sort(F.collect_list(value)).alias("_values")))
    band = band_udf(seed, replicates, level)(F.col("_values"), F.col(key), day_number)
    return (groups.withColumn("_band", band)
            .select(key, day, "n", "mean_emissions", F.col("_band.lower").alias("lower"),
                    F.col("_band.upper").alias("upper")))
