"""Single-pass column means and covariances: the sufficient statistics for a linear model."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.operators.partials import aggregate_batches


@dataclass(frozen=True)
class Moments:
    """The count, means and population covariances of a set of rows."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix. Constant columns get an exact mean and zero variance."""
        mean = values[0] + (values - values[0]).mean(axis=0)
        centred = values - mean
        return cls(len(values), mean, centred.T @ centred / len(values))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        weight = other.n / n
        delta = other.mean - self.mean
        within = (1 - weight) * self.covariance + weight * other.covariance
        between = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(n, self.mean + weight * delta, within + between)

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        denominator = math.sqrt(self.covariance[i, i] * self.covariance[j, j])
        return (
            max(-1.0, min(1.0, float(self.covariance[i, j]) / denominator))
            if denominator
            else None
        )

    def rescaled(
        self, columns: Sequence[int], offset: np.ndarray, scale: np.ndarray
    ) -> "Moments":
        """Return the moments of ``(x - offset) / scale`` for the selected columns."""
        covariance = self.covariance[np.ix_(columns, columns)] / np.outer(scale, scale)
        return Moments(self.n, (self.mean[columns] - offset) / scale, covariance)


def compute_moments_by(
    df: DataFrame, expressions: Sequence[str], key: str = "0"
) -> dict[int, Moments]:
    """Compute moments of non-null SQL expressions, grouped by a low-cardinality integer ``key``."""

    def summarise_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        keys, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        values = np.array(columns).T
        for group_key in np.unique(keys):
            yield group_key, _pack_moments(Moments.of(values[keys == group_key]))

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _pack_moments(_unpack_moments(a) + _unpack_moments(b))

    value_exprs = [
        f"double({expression}) AS cell_{i}" for i, expression in enumerate(expressions)
    ]
    packed_by_key = aggregate_batches(
        df.selectExpr(f"{key} AS key", *value_exprs), summarise_batch, merge
    )
    return {
        group_key: _unpack_moments(packed)
        for group_key, packed in packed_by_key.items()
    }


def _pack_moments(moments: Moments) -> np.ndarray:
    return np.vstack(
        [np.full_like(moments.mean, moments.n), moments.mean, moments.covariance]
    )


def _unpack_moments(packed: np.ndarray) -> Moments:
    return Moments(int(packed[0, 0]), packed[1], packed[2:])
