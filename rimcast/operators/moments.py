"""Means and covariances of an array column, computed from one small Gram matrix per partition."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.matrices import to_matrix


class Moments(NamedTuple):
    """Row count, mean vector and population covariance matrix (divisor n)."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    def deviation(self) -> np.ndarray:
        """Return each element's standard deviation; exactly 0 for a constant."""
        return np.sqrt(self.covariance.diagonal())

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either element is constant."""
        with np.errstate(invalid="ignore"):
            return np.clip(
                self.covariance / np.outer(self.deviation(), self.deviation()), -1, 1
            )


def compute_moments(df: DataFrame, column: str, num_features: int) -> Moments:
    """Compute the moments of an array column with ``num_features`` non-null doubles per row.

    The first row is subtracted from every row to avoid losing precision when means are large.
    """
    first_row = df.select(column).first()
    if first_row is None:
        return Moments(
            0, np.zeros(num_features), np.zeros((num_features, num_features))
        )
    shift = np.array(first_row[0])

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((1 + num_features, 1 + num_features))
        for batch in batches:
            values = np.c_[np.ones(len(batch)), to_matrix(batch[column]) - shift]
            products += values.T @ values
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    gram_entries = (
        df.select(column)
        .mapInArrow(sum_products, "cell bigint, product double")
        .groupBy("cell")
        .agg(F.sum("product").alias("product"))
    )
    gram = (
        gram_entries.toArrow()
        .sort_by("cell")["product"]
        .to_numpy()
        .reshape(1 + num_features, -1)
    )
    count = gram[0, 0]
    offset = gram[0, 1:] / count
    return Moments(
        int(count), shift + offset, gram[1:, 1:] / count - np.outer(offset, offset)
    )
