"""Whitens embeddings: rotates them to their principal components and scales each to variance one.

The components come from an incremental eigendecomposition. A task keeps the mean of
its vectors and the eigenvalues and eigenvectors of their scatter matrix, and never the
matrix itself. Each further vector is a rank-one change: the new eigenvalues are the
roots of the secular equation, after the directions that the change doesn't touch have
been taken out (deflation). Two tasks' results are joined in the same way, by one
rank-one change for each eigenvector of the second. The rounding errors of so many steps
are removed at the end: all vectors are projected on the eigenvectors found, and the
small covariance matrix of the projections is diagonalised (Rayleigh-Ritz).

Vectors are rounded down to 64ths and shifted, so that their sums are exact and do not
depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, saved

STEPS, SHIFT = 64, 1_000_000
#: Beyond this, a rounded entry is no exact double.
LARGEST = float(1 << 52)
MAX_COMPONENTS = 32
#: So many tasks' results are joined at a time.
FAN_IN = 16
EPS = np.finfo(float).eps
#: An eigenvalue below this share of the largest is rounding noise.
NOISE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, for rising poles and positive weights.

    One root lies behind each pole. It is returned as the nearest pole's number and the
    distance from it, which keeps the digits that a plain root would lose. The equation
    is replaced by one with two poles at each step, within bounds that only narrow.
    """
    n, i = len(poles), np.arange(len(poles))
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    gaps = ends - poles
    from_next = (1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1) < 0) & (i < n - 1)
    origin = i + from_next
    delta = poles - poles[origin][:, None]
    left, right = delta[i, i], np.append(poles[1:], poles[-1] + 2 * weights.sum()) - poles[origin]
    low, high = np.where(from_next, -gaps / 2, 0), np.where(from_next, 0, np.where(i < n - 1, gaps / 2, gaps))
    x, before = (low + high) / 2, i[:, None] >= i
    for _ in range(steps):
        away = delta - x[:, None]
        terms = weights / away
        slopes = terms / away
        value, slope = 1 + terms.sum(axis=1), slopes.sum(axis=1)
        found = np.abs(value) <= 16 * EPS * (1 + np.abs(terms).sum(axis=1))  # zero but for rounding
        if found.all():
            break
        slope_before = (slopes * before).sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        a, b = left - x, right - x
        p = (a + b) * value - a * b * slope
        q = a * b * value
        c = value - a * slope_before - b * (slope - slope_before)
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):  # of both forms, the one without cancellation is taken
            step = np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
        x = np.where(found, x, np.where((x + step > low) & (x + step < high), x + step, (low + high) / 2))
    return origin, x


@dataclass
class Spectrum:
    """The number, mean and scatter of vectors: ``vectors @ diag(values) @ vectors.T``, values rising."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(0), np.zeros((dimensions, 0)))

    def add(self, vector: np.ndarray, weight: float = 1) -> None:
        """Count one vector ``weight`` times."""
        total = self.n + weight
        change = vector - self.mean
        self.change_by(change * np.sqrt(self.n * weight / total))
        self.n, self.mean = total, self.mean + change * (weight / total)

    def change_by(self, change: np.ndarray) -> None:
        """Add ``change @ change.T`` to the scatter matrix."""
        size = np.linalg.norm(change)
        if not size:
            return
        parts = self.vectors.T @ change
        rest = change - self.vectors @ parts
        again = self.vectors.T @ rest  # a second projection keeps the new direction at right angles
        parts, rest = parts + again, rest - self.vectors @ again
        if len(parts) < len(change) and np.linalg.norm(rest) > 1e-10 * size:
            new = np.linalg.norm(rest)
            self.vectors = np.column_stack([rest / new, self.vectors])
            self.values, parts = np.append(0, self.values), np.append(new, parts)
        self._update(parts)

    def _update(self, parts: np.ndarray) -> None:
        values, vectors = self.values, self.vectors
        noise = 8 * EPS * max(values[-1], parts @ parts)
        for i in np.flatnonzero(np.diff(values) <= noise):  # of equal eigenvalues, turn all but the last away from the change
            size = np.hypot(parts[i], parts[i + 1])
            if size:
                c, s = parts[i + 1] / size, parts[i] / size
                vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
                parts[i], parts[i + 1] = 0, size
        touched = np.flatnonzero(np.abs(parts) * np.linalg.norm(parts) > noise)
        if not len(touched):
            return
        poles, weights = values[touched], parts[touched] ** 2
        origin, x = secular_roots(poles, weights)
        away = poles[:, None] - poles[origin] - x  # poles in rows, roots in columns
        ratio = poles[:, None] - poles
        np.fill_diagonal(ratio, 1)
        exact = np.sqrt(np.abs(np.prod(away / ratio, axis=1))) * np.sign(parts[touched])  # weights that have exactly these roots
        turn = exact[:, None] / away
        turn /= np.linalg.norm(turn, axis=0)
        vectors[:, touched] = vectors[:, touched] @ turn
        values[touched] = poles[origin] + x
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def join(self, other: Spectrum) -> None:
        """Count all vectors of ``other`` too."""
        if other.n:
            for value, vector in zip(other.values, other.vectors.T):
                self.change_by(np.sqrt(max(value, 0)) * vector)
            change, total = other.mean - self.mean, self.n + other.n
            self.change_by(change * np.sqrt(self.n * other.n / total))
            self.n, self.mean = total, self.mean + change * (other.n / total)


SPECTRUM = "n double, mean array<double>, values array<double>, vectors array<double>, high array<long>, low array<long>"


def _row(found: Spectrum, high: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    values = [[found.n], *([v.ravel().tolist()] for v in (found.mean, found.values, found.vectors, high, low))]
    types = [pa.float64(), *[pa.list_(pa.float64())] * 3, *[pa.list_(pa.int64())] * 2]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["n", "mean", "values", "vectors", "high", "low"])


def rounded(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The batch's vectors as whole numbers, one a row."""
    entries = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
    return np.floor(STEPS * entries).astype(np.int64) + SHIFT


def _partial_spectra(dimensions: int):
    """One row a task: the spectrum of its vectors, and their exact sums as high and low 26 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, high, low = Spectrum.empty(dimensions), np.zeros(dimensions, np.int64), np.zeros(dimensions, np.int64)
        for batch in batches:
            x = rounded(batch, dimensions)
            high, low = high + (x >> 26).sum(axis=0), low + (x & (1 << 26) - 1).sum(axis=0)
            for vector, copies in zip(*np.unique(x, axis=0, return_counts=True)):  # copies are one change
                found.add((vector - SHIFT).astype(float), float(copies))
        if found.n:
            yield _row(found, high, low)

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        for r in batch.to_pylist():
            mean, high, low = np.array(r["mean"]), np.array(r["high"], np.int64), np.array(r["low"], np.int64)
            part = Spectrum(r["n"], mean, np.array(r["values"]), np.array(r["vectors"]).reshape(len(mean), -1))
            if found is None:
                found, highs, lows = part, high, low
            else:
                found.join(part)
                highs, lows = highs + high, lows + low
    if found:
        yield _row(found, highs, lows)


@dataclass(frozen=True)
class Whitening:
    """Exact ``n`` and ``sums`` of the rounded vectors; unit ``components`` in columns with their ``variances``, falling."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` without rounding: Python integers if 64 bits could be too few for a row's sum of squares."""
        largest = int(np.abs(x).max(initial=0)) * self.n + max(map(abs, self.sums.tolist()), default=0)
        if largest < 1 << 62:
            found = x * self.n - self.sums.astype(np.int64)
            if len(self.sums) * int(np.abs(found).max(initial=0)) ** 2 < 1 << 62:
                return found
        return x.astype(object) * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.n).astype(float)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _covariance_of(project, dimensions: int, size: int):
    """One row a task: the sum of the products of its projected vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = project(rounded(batch, dimensions))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["products"])

    return run


def _summed(vectors: DataFrame, project, dimensions: int, size: int) -> np.ndarray:
    """The sum over all vectors of the products of their projections; partial sums meet in Spark, one matrix reaches the driver."""
    parts = vectors.mapInArrow(_covariance_of(project, dimensions, size), "products array<double>")
    sums = parts.select(F.posexplode("products").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size * size)
    total[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return total.reshape(size, size)


def usable_vectors(rows: DataFrame, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """``vec_id, vector`` of rows that can be whitened.

    Null vectors go, and those with null or non-finite entries or entries too large for
    exact rounding, and empty ones. All others must have one length: of several, the most frequent
    (ties: the largest) counts, and the other rows go.
    """
    entries = F.col(vector).cast("array<double>")
    good = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) * STEPS < LARGEST))
    rows = rows.select(F.col(row_id).cast("long").alias("vec_id"), entries.alias("vector")).where(good & (F.size("vector") > 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def fit_whitening(vectors: DataFrame, max_components: int = MAX_COMPONENTS) -> Whitening | None:
    """The whitening of :func:`usable_vectors`, or None without any.

    Directions without variance have no component.
    """
    first = vectors.first()
    if first is None:
        return None
    dimensions = len(first["vector"])
    spectra = saved(vectors.mapInArrow(_partial_spectra(dimensions), SPECTRUM), "spectra")
    while (parts := spectra.count()) > 1:
        spectra = saved(spectra.repartition(-(-parts // FAN_IN)).mapInArrow(_joined, SPECTRUM), "spectra")
    found = spectra.first()
    sums = np.array([(h << 26) + l for h, l in zip(found["high"], found["low"])], dtype=object)
    basis = np.linalg.qr(np.array(found["vectors"]).reshape(dimensions, -1))[0]
    n = int(found["n"])
    size = basis.shape[1]
    if not size:
        return Whitening(n, sums, basis, np.zeros(0), 0.0)
    centre = Whitening(n, sums, basis, np.ones(size), 0.0)
    values, turn = np.linalg.eigh(_summed(vectors, centre.whitened, dimensions, size) / n)
    kept = np.flatnonzero(values > NOISE * values[-1])[::-1][:max_components]
    return Whitening(n, sums, basis @ turn[:, kept], values[kept], float(values.sum()))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """For each row and component: ``whitened``, its coordinate, and ``explained``, the component's share of all variance.

    ``deviation`` is the row's squared distance from the mean, times ``n`` squared, in the
    units of the rounded vectors; null where it takes more than 64 bits.
    """
    size, dimensions = len(fit.variances), len(fit.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        for batch in batches:
            x, rows = rounded(batch, dimensions), np.repeat(np.arange(batch.num_rows), size)
            squares = (fit.deviations(x) ** 2).sum(axis=1).tolist()
            deviation = pa.array([s if s < 1 << 63 else None for s in squares], pa.int64())
            component = np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(component), deviation.take(pa.array(rows)), pa.array(fit.whitened(x).ravel())],
                ["vec_id", "component", "deviation", "whitened"],
            )

    rows = vectors.mapInArrow(run, "vec_id long, component int, deviation long, whitened double")
    explained = F.array(*[F.lit(float(v)) for v in fit.variances / fit.total_variance]) if size else F.array(F.lit(None).cast("double"))
    return rows.withColumn("n", F.lit(fit.n).cast("long")).withColumn("explained", explained[F.col("component") - 1])


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry."""
    size = len(fit.variances)
    if not size:
        return 0.0
    return float(np.abs(_summed(vectors, fit.whitened, len(fit.sums), size) / fit.n - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in their first 32 whitened components."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"))
    fit = fit_whitening(vectors) or Whitening(0, np.zeros(0, dtype=object), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = whiten(vectors, fit).withColumn("identity_error", F.lit(identity_error(vectors, fit)))
    return rows.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
