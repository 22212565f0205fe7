"""Whitens embeddings: their strongest components, each with variance one and uncorrelated.

The components come from the covariance by spectral divide and conquer. The orthogonal polar
factor of the covariance minus a shift is +1 on the components above the shift and -1 on those
below, so it gives projectors on both subspaces; each is split again until single components are
left. The polar factor is found by dynamically weighted Halley steps, each one QR decomposition.

Spark counts, sums and multiplies; what reaches the driver has the size of the covariance.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.vectors import matrix, width_of

# Rows and size of entries up to which floating-point products of whole numbers are exact together.
EXACT_ROWS, EXACT_SIZE = 1 << 12, 1 << 20
# Components with a smaller share of all variance are rounding, not data.
LEAST_SHARE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor U of a symmetric matrix a = U H, H positive."""
    n, eps = len(a), np.finfo(float).eps
    x, low = a / np.linalg.norm(a), eps
    while True:
        # Weights that lift all singular values between ``low`` and 1 as far as one step can.
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))[0]
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (wa + wb * low ** 2) / (1 + wc * low ** 2))
        if 1 - low < 10 * eps and change < n * np.cbrt(eps):
            return x


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors) of a symmetric matrix, values falling, vectors in columns."""
    values, vectors, noise = [], [], np.finfo(float).eps * np.linalg.norm(a)
    rng = np.random.default_rng(0)
    parts = [(a, np.eye(len(a)))] if len(a) else []
    while parts:
        part, basis = parts.pop()
        n = len(part)
        if np.linalg.norm(part - np.diag(np.diag(part))) <= n * noise:
            values += list(np.diag(part))
            vectors += list(basis.T)
            continue
        # The mean of the values lies between the smallest and the largest, so both sides get some.
        shift = np.trace(part) / n
        spread = np.linalg.norm(part - shift * np.eye(n)) / np.sqrt(n)
        while True:
            upper = (polar_factor(part - shift * np.eye(n)) + np.eye(n)) / 2
            above = np.trace(upper)
            if abs(above - round(above)) < 1e-6 and 0 < round(above) < n:
                break
            # A value on the shift itself belongs to neither side.
            shift += (rng.random() - 0.5) * spread / 100
        k = round(above)
        q = np.linalg.qr(upper @ rng.standard_normal((n, n)))[0]
        for projector, side in ((upper, q[:, :k]), (np.eye(n) - upper, q[:, k:])):
            side = np.linalg.qr(projector @ side)[0]
            own = side.T @ part @ side
            parts.append(((own + own.T) / 2, basis @ side))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).reshape(len(values), -1)[order].T


class Whitening(NamedTuple):
    """``count`` distinct vectors with ``sums`` by dimension; variances and unit vectors of the strongest components.

    ``error`` is the largest entry, by size, of the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.count for s in self.sums])) @ (self.vectors / np.sqrt(self.values))


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> list:
    """The sum of ``measure`` over all vectors: within tasks first, then by place in Spark."""
    decimal = kind.startswith("decimal")

    def run(batches):
        total = None
        for batch in batches:
            for k in range(0, batch.num_rows, EXACT_ROWS):
                part = measure(matrix(batch.column("embedding").slice(k, EXACT_ROWS), width, np.int64)).ravel()
                total = part if total is None else total + part
        if total is not None:
            value = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0)) if decimal else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), value], ["place", "value"])

    found = rows.select("embedding").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("v"))
    return [int(r["v"]) if decimal else r["v"] for r in sorted(found.collect())]


def _sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of columns."""
    return x.astype(object).sum(0) if np.abs(x).max(initial=0) >= 1 << 50 else x.sum(0).astype(object)


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of each two columns."""
    large = (np.abs(x) >= EXACT_SIZE).any(1)
    some, rest = x[~large].astype(float), x[large].astype(object)
    total = (some.T @ some).astype(np.int64).astype(object)
    return total + rest.T @ rest if len(rest) else total


def fit(vectors: DataFrame, keep: int = 4) -> Whitening:
    """The ``keep`` strongest components of the distinct embeddings, which are arrays of whole numbers.

    Components without variance are left out, so there may be fewer, or none for an empty table. The driver
    sees one number for each two dimensions.
    """
    width = width_of(vectors)
    rows = stored(vectors.select("embedding").distinct(), "distinct-vectors")
    n = rows.count()
    if not n or not width:
        return Whitening(n, [0] * width, np.zeros(0), np.zeros((width, 0)), np.zeros(0))
    sums = _total(rows, _sums, width, "decimal(38,0)")
    # Taken from whole numbers near the mean, the products stay small; what the mean has beyond them is exact, too.
    centre = np.array([s // n for s in sums], np.int64)
    products = _total(rows, lambda x: _products(x - centre), width, "decimal(38,0)")
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    # Python divides whole numbers of any size with one rounding.
    covariance = np.array([(n * products[i * width + j] - rest[i] * rest[j]) / (n * n) for i in range(width) for j in range(width)])
    covariance = covariance.reshape(width, width)
    values, axes = components(covariance)
    total = np.trace(covariance)
    keep = min(keep, int((values > LEAST_SHARE * total).sum()))
    found = Whitening(n, sums, values[:keep], axes[:, :keep], values[:keep] / (total or 1))
    if not keep:
        return found

    def squares(x: np.ndarray) -> np.ndarray:
        z = found.apply(x)
        return z.T @ z

    white = np.array(_total(rows, squares, width, "double")).reshape(keep, keep) / n
    return found._replace(error=float(np.abs(white - np.eye(keep)).max()))


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Squared distances to the mean, times count squared; None beyond 64 bits."""
    size = count * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    exact = np.int64 if size ** 2 * max(1, x.shape[1]) < 1 << 63 else object
    away = x.astype(exact) * count - np.array(sums, exact)
    return [int(v) if v < 1 << 63 else None for v in (away * away).sum(1)]


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, component (from 1), deviation, whitened and explained: one row for each component of each row of ``vectors``.

    ``vectors`` has vec_id and embedding, an array of whole numbers, not null; other columns are ignored, repeated rows and
    null ids stay. deviation is the sum of (count * x - sums)^2 over all dimensions, exact, and null where it passes 64 bits.
    The fitted numbers travel with the tasks; they take the space of ``keep`` vectors.
    """
    width = len(fitted.sums)

    def run(batches):
        for batch in batches:
            x = matrix(batch.column("embedding"), width, np.int64)
            white = fitted.apply(x) if len(fitted.values) else np.zeros((len(x), 0))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(_deviations(x, fitted.count, fitted.sums), pa.int64()), lists],
                                             ["vec_id", "deviation", "white"])

    rows = vectors.select("vec_id", "embedding")
    share = F.array(*[F.lit(float(v)) for v in fitted.explained]) if len(fitted.explained) else F.array(F.lit(0.0))
    return (rows.mapInArrow(run, f"vec_id {dict(rows.dtypes)['vec_id']}, deviation long, white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "deviation", "whitened", F.get(share, "at").alias("explained")))
