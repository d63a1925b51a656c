"""Whitening of embedding vectors: projections on their leading principal components with unit variance.

Vectors are first put on a grid of whole numbers.  Sums of these are exact in any order, so the mean
that every covariance needs first is exact too, however far the vectors lie from zero.  The covariance
matrix is never formed: the eigenvalue solver asks for its products with a few vectors, and each
product is one pass over the rows whose partial sums meet on the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.eigen import leading_pairs
from kestrel.llm.sums import blocks, total
from kestrel.llm.tables import stored

#: Larger entries on the grid count as infinite, so that sums stay within 64 bits.
LARGEST = 1 << 40
#: Components with less than this share of the largest variance are rounding noise of constant directions.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """Mean and leading components of the fitted rows, on the grid."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean, without rounding large numbers first."""
        whole, rest = np.divmod(self.sums, self.rows)
        return (x - whole) - rest / self.rows

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact squared distance from the mean times the squared row count, as Python integers."""
        away = x.astype(object) * self.rows - self.sums.astype(object)
        return (away * away).sum(axis=1)


def on_grid(vectors: DataFrame, scale: int = 1024, shift: int = 0, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """(vec_id, x): each entry c as the whole number floor(scale * c) + shift.

    Rows without a vector, with an empty one or with entries that are null or not finite are left out.  Repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            entries = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
            with np.errstate(invalid="ignore", over="ignore"):
                entries = np.floor(scale * entries) + shift
                bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) < LARGEST))])
            ends = np.cumsum(sizes)
            good = (sizes > 0) & (bad[ends] == bad[ends - sizes])
            kept = entries[np.repeat(good, sizes)].astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes[good])]).astype(np.int32)
            yield pa.record_batch([batch.column(0).filter(pa.array(good)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept))],
                                  names=["vec_id", "x"])

    return vectors.select(F.col(id_column).cast("long"), vector_column).mapInArrow(run, "vec_id long, x array<long>")


def fit_whitening(grid: DataFrame, components: int = 8) -> Whitening | None:
    """Mean and the components of largest variance over all rows of ``on_grid``; None without rows.

    Fewer components come back if the vectors have fewer dimensions or do not vary in more directions.
    The table is read some thirty times, so store it first.  Vectors of different lengths raise.
    """
    shape = grid.agg(F.count("*").alias("rows"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if not shape.rows:
        return None
    if shape.least != shape.most:
        raise ValueError(f"vectors have between {shape.least} and {shape.most} entries")
    size = shape.most
    sums = total(grid, "x", lambda x: x.sum(axis=0), "long")
    fit = Whitening(shape.rows, sums, np.ones(1), np.zeros((size, 1)), 0.0)
    fit.total_variance = float(total(grid, "x", lambda x: np.square(fit.centred(x)).sum(keepdims=True))[0]) / fit.rows

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            near = fit.centred(x)
            return near.T @ (near @ columns)
        return total(grid, "x", part).reshape(columns.shape) / fit.rows

    values, vectors = leading_pairs(covariance_times, size, components)
    used = values > LEAST_SHARE * max(values[0], np.finfo(float).tiny)
    return Whitening(fit.rows, sums, values[used], vectors[:, used], fit.total_variance)


def identity_error(grid: DataFrame, fit: Whitening) -> float:
    """Largest entry by which the covariance of all whitened rows departs from the identity; 0 without components."""
    count = len(fit.variances)
    if not count:
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        white = fit.whiten(x)
        return white.T @ white

    return float(np.abs(total(grid, "x", part).reshape(count, count) / fit.rows - np.eye(count)).max())


def whiten(grid: DataFrame, fit: Whitening | None) -> DataFrame:
    """One row per row of ``grid`` and component: ``vec_id``, ``component`` (from 1), ``whitened`` and ``deviation``.

    ``deviation`` is the exact squared distance of the row from the mean, times the squared number of fitted rows.
    """
    schema = "vec_id long, component int, whitened double, deviation decimal(38,0)"
    count = len(fit.variances) if fit else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for x in blocks(batch.column(1)) if count else ():
                ids = batch.column(0).slice(low, len(x))
                low += len(x)
                row = np.repeat(np.arange(len(x)), count)
                yield pa.record_batch([
                    ids.take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(fit.whiten(x).ravel()), pa.array(list(fit.deviation(x)), pa.decimal128(38, 0)).take(pa.array(row))],
                    names=["vec_id", "component", "whitened", "deviation"])

    return grid.select("vec_id", "x").mapInArrow(run, schema)


def whitened_vectors(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 0,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whiten a table of vectors by its own components.

    Adds to the columns of ``whiten``: ``n``, the fitted rows; ``explained``, the component's share of the total
    variance; ``identity_error``, how far the whitened covariance is from the identity.  Left-out rows are those of
    ``on_grid``.  Vectors that do not vary, a single one for example, have no component and give no rows.
    """
    grid = stored(on_grid(vectors, scale, shift, id_column, vector_column), "vectors")
    fit = fit_whitening(grid, components)
    shares = [float(v / fit.total_variance) for v in fit.variances] if fit else []
    explained = F.get(F.array(*map(F.lit, shares)), F.col("component") - 1) if shares else F.lit(0.0)
    return whiten(grid, fit).withColumns({
        "n": F.lit(fit.rows if fit else 0).cast("long"), "explained": explained.cast("double"),
        "identity_error": F.lit(identity_error(grid, fit) if fit else 0.0)})
