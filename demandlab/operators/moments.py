"""Sufficient statistics for linear models: means and centred cross products.

One scan reduces each partition to a few kilobytes per group. These partial aggregates merge
exactly (Chan, Golub and LeVeque, 1979) across partitions, folds or streaming micro-batches,
so any number of models can be fitted and validated without rescanning the data.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, starmap
from operator import itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MOMENTS_SCHEMA = (
    "n bigint, mean array<double>, scatter array<double>, binary array<boolean>"
)
_GROUPED_SCHEMA = f"group bigint, {MOMENTS_SCHEMA}"
_ARRAY_FIELDS = ("mean", "scatter", "binary")

# Number of tasks that merge a group's partial aggregates before the final single-task merge.
MERGE_TASKS = 32

# Per-task buffer limit. With many wide groups, partial aggregates are flushed early.
MAX_BUFFERED_BYTES = 256 * 2**20


@dataclass(frozen=True, eq=False)
class Moments:
    """Mergeable summary statistics for ``n`` rows.

    ``scatter`` holds the sums of products of deviations from ``mean``, and ``binary`` flags
    columns containing only 0 and 1. A constant column has a scatter of exactly 0.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    binary: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Compute moments from a non-empty matrix of shape (n_columns, n_rows)."""
        first_sample = matrix[:, :1]
        deviations = matrix - first_sample
        offset = deviations.mean(axis=1, keepdims=True)
        deviations -= offset
        is_binary = ((matrix == 0) | (matrix == 1)).all(axis=1)
        return cls(
            matrix.shape[1],
            (first_sample + offset).ravel(),
            deviations @ deviations.T,
            is_binary,
        )

    def __add__(self, other: Self) -> Self:
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return type(self)(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
            self.binary & other.binary,
        )

    def subset(self, column_indices: Sequence[int]) -> Self:
        """Return the moments of the columns at ``column_indices``."""
        idx = list(column_indices)
        return type(self)(
            self.n, self.mean[idx], self.scatter[np.ix_(idx, idx)], self.binary[idx]
        )

    def combined(self, weights: np.ndarray) -> Self:
        """Return the moments of linear combinations of the columns, one per row of ``weights``."""
        scatter = weights @ self.scatter @ weights.T
        return type(self)(
            self.n, weights @ self.mean, scatter, np.zeros(len(weights), bool)
        )

    def to_record(self) -> dict[str, Any]:
        """Serialise to a record matching ``MOMENTS_SCHEMA``."""
        return {"n": self.n} | {
            name: getattr(self, name).ravel() for name in _ARRAY_FIELDS
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Deserialise a record produced by ``to_record``."""
        mean = np.array(record["mean"])
        scatter = np.array(record["scatter"]).reshape(len(mean), len(mean))
        return cls(record["n"], mean, scatter, np.array(record["binary"]))


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Merge one or more partial aggregates into the moments of all their rows."""
    return reduce(Moments.__add__, partials)


def compute_grouped_moments(
    df: DataFrame, value_exprs: Sequence[str], group: str
) -> dict[int, Moments]:
    """Collect the moments of finite ``value_exprs`` for a small number of groups, such as folds."""
    return dict(
        _decode_moments(
            _aggregate_moments(df, value_exprs, group).toArrow().to_batches()
        )
    )


def iter_ordered_moments(
    df: DataFrame, value_exprs: Sequence[str], group: str
) -> Iterator[tuple[int, Moments]]:
    """Yield moments for any number of groups in ascending order, one partition at a time."""
    for record in (
        _aggregate_moments(df, value_exprs, group).orderBy("group").toLocalIterator()
    ):
        yield record["group"], Moments.from_record(record)


def compute_table_moments(df: DataFrame, value_exprs: Sequence[str]) -> Moments | None:
    """Return the moments of finite ``value_exprs`` over all rows, or None if ``df`` is empty."""
    return compute_grouped_moments(df, value_exprs, "0").get(0)


def _aggregate_moments(
    df: DataFrame, value_exprs: Sequence[str], group: str
) -> DataFrame:
    """Compute moments per partition, then merge them into one row per group."""
    columns = (f"double({expr}) AS x{index}" for index, expr in enumerate(value_exprs))
    summaries = df.selectExpr(f"bigint({group}) AS group", *columns).mapInArrow(
        _summarise_partition, _GROUPED_SCHEMA
    )
    for n_merge_tasks in (MERGE_TASKS, 1):
        summaries = (
            summaries.selectExpr(
                "*", f"spark_partition_id() % {n_merge_tasks} AS merger"
            )
            .repartition("group", "merger")
            .sortWithinPartitions("group")
            .mapInArrow(_merge_summaries, _GROUPED_SCHEMA)
        )
    return summaries


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, Moments] = {}
    for batch in batches:
        groups = batch.column(0).to_numpy()
        matrix = np.stack([np.asarray(column) for column in batch.columns[1:]])
        for group in np.unique(groups).tolist():
            partial = Moments.of(matrix.compress(groups == group, axis=1))
            if (
                group not in buffer
                and len(buffer) * partial.scatter.nbytes > MAX_BUFFERED_BYTES
            ):
                yield _encode_moments(*buffer.popitem())
            buffer[group] = buffer[group] + partial if group in buffer else partial
    yield from starmap(_encode_moments, buffer.items())


def _merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group, partials in groupby(_decode_moments(batches), itemgetter(0)):
        yield _encode_moments(group, merge_moments(partial for _, partial in partials))


def _decode_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for group, n, *arrays in zip(
            *batch.select(["group", "n", *_ARRAY_FIELDS]).columns, strict=True
        ):
            record = {
                name: array.values
                for name, array in zip(_ARRAY_FIELDS, arrays, strict=True)
            }
            yield group.as_py(), Moments.from_record(record | {"n": n.as_py()})


def _encode_moments(group: int, moments: Moments) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"group": group, **moments.to_record()}])
