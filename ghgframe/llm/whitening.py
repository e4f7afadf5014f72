"""Whitening: project vectors on their leading directions of variance, each scaled to one.

The covariance is summed over all vectors by Spark, centred before it is multiplied.  What is
left is one symmetric matrix, as large as the number of dimensions, whose leading eigenvalues
are found by slicing its spectrum.  The signs of the pivots of ``L D L'`` of the matrix minus
a shift count the eigenvalues above the shift, which cuts out an interval for each of them;
Rayleigh quotient iteration then converges to the eigenvalue in the interval, and counts just
above and below the result certify its number.

Vectors that are null or hold nulls, NaN or infinities are left out; a shorter vector counts
as continued with zeros, and equal rows all count.  Directions without variance can't be
scaled and are left out, so a table with no or only equal vectors has no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.llm.vectors import is_finite, matrix, whole_steps
from ghgframe.session import saved

COMPONENTS = 8
OFFSET = 100_000
TINY = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of the tridiagonal matrix with the eigenvalues of ``a``."""
    a, side = a.copy(), np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        v = a[k + 1:, k].copy()
        side[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= side[k]
        if not v.any():
            continue
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
    return np.diag(a).copy(), side


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues lie above the shift: the positive pivots of ``L D L'``."""
    diagonal, side = form
    pivot, above = 1.0, 0
    for d, square in zip((diagonal - shift).tolist(), [0.0, *(side ** 2).tolist()]):
        pivot = d - square / pivot or 1e-300
        above += pivot > 0
    return above


def _isolated(form: tuple, number: int, low: float, high: float, scale: float
              ) -> tuple[float, float]:
    """A narrow interval that holds the eigenvalue of this number, alone unless others equal
    it to double precision."""
    above_low, above_high = count_above(form, low), count_above(form, high)
    while (high - low > 16 * TINY * scale
           and ((above_high, above_low) != (number - 1, number) or high - low > scale / 1000)):
        middle = (low + high) / 2
        above = count_above(form, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, high


def _rayleigh(a: np.ndarray, low: float, high: float, scale: float, found: np.ndarray
              ) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit vector in the interval, orthogonal to the vectors ``found``."""
    def cleaned(v):
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    slack, middle = 64 * TINY * scale, (low + high) / 2
    v = cleaned(np.random.default_rng(len(found)).standard_normal(len(a)))
    shift, best = middle, (np.inf, middle, v)
    for _ in range(50):
        try:
            v = cleaned(np.linalg.solve(a - shift * np.eye(len(a)), v))
        except np.linalg.LinAlgError:      # the shift is an eigenvalue to the last bit
            v = cleaned(np.linalg.solve(a - (shift + 4 * TINY * scale) * np.eye(len(a)), v))
        value = float(v @ a @ v)
        error = float(np.linalg.norm(a @ v - value * v))
        inside = low - slack <= value <= high + slack
        if inside and error < best[0]:
            best = (error, value, v)
        elif best[0] <= slack:
            break
        # outside the interval the quotient would run to a neighbour
        shift = value if inside else middle
    return best[1], best[2]


def leading_eigenvectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit vectors as rows."""
    form = tridiagonal(a)
    scale = float(np.linalg.norm(a))           # no eigenvalue is larger
    zero, margin = len(a) * TINY * scale, 1e-10 * scale
    wanted = min(count, count_above(form, zero) if scale else 0)
    values, vectors = np.zeros(wanted), np.zeros((wanted, len(a)))
    for i in range(wanted):
        low, high = _isolated(form, i + 1, zero, scale * 1.001, scale)
        values[i], vectors[i] = _rayleigh(a, low, high, scale, vectors[:i])
        if not (count_above(form, values[i] + margin) <= i
                < count_above(form, values[i] - margin)):
            raise ArithmeticError(f"eigenvalue {i + 1} could not be certified")
    return values, vectors


def _summed(rows: DataFrame, width: int, kind: str, table) -> np.ndarray:
    """The sum over all rows of ``table(x)``, an array made from a block of vectors.

    Each task adds up its own rows; the tasks' arrays are added entry by entry, so what
    reaches Spark's driver is one array.
    """
    def partial(batches):
        total = sum(table(matrix(b.column(0), width)) for b in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    cells = (rows.select("x").mapInArrow(partial, f"cell long, part {kind}")
             .groupBy("cell").agg(F.sum("part").alias("part")).orderBy("cell").collect())
    return np.array([c["part"] for c in cells])


def whitened(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id",
             vector: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and
    component.

    Vectors are taken in whole steps of 1/1024, moved by a constant.  ``deviation`` is the exact
    squared distance of n times the vector from the sum of all n, null beyond a long;
    ``explained`` is the component's share of all variance, and ``identity_error`` how far the
    covariance of the result is from the identity matrix.
    """
    x = F.transform(whole_steps(vector), lambda c: c + OFFSET)
    rows = vectors.where(is_finite(vector)).select(F.col(vec_id).alias("vec_id"), x.alias("x"))
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    padded = F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(width) - F.size("x")))
    rows = rows.withColumn("x", padded)
    sums = _summed(rows, width, "long", lambda m: m.sum(0)).astype(np.int64)
    mean = sums / max(n, 1)
    covariance = _summed(rows, width, "double", lambda m: (m - mean).T @ (m - mean)).reshape(
        width, width) / max(n, 1)
    values, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    scaled = directions.T / np.sqrt(values)
    k = len(values)

    def projected(batches):
        for b in batches:
            m = matrix(b.column("x"), width)
            ends = pa.array(np.arange(len(m) + 1) * k, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), _deviations(m, n, sums),
                 pa.ListArray.from_arrays(ends, ((m - mean) @ scaled).ravel())],
                ["vec_id", "deviation", "x"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    result = saved(rows.mapInArrow(projected, f"vec_id {kind}, deviation long, x array<double>"),
                   "whitened")
    own = _summed(result, k, "double", lambda w: w.T @ w).reshape(k, k) / max(n, 1)
    error = float(np.abs(own - np.eye(k)).max(initial=0.0))
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]).cast("array<double>")
    return (result.select("vec_id", "deviation", F.posexplode("x").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per row the exact sum of (n x - S)^2, null where it exceeds a long."""
    rough = ((n * x.astype(float) - sums) ** 2).sum(1)
    return pa.array(((n * x - sums) ** 2).sum(1), mask=rough > 2.0 ** 62)
