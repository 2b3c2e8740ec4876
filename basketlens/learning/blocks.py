"""Block-wise aggregation over a feature table that returns statistics to the driver instead of rows.

The iterative fits in this package need many passes. The table is therefore packed once into cached NumPy
blocks, and fits on the same table, such as the candidates of a hyperparameter sweep, share each pass. If an
executor is lost, only its blocks are recomputed from the table.
"""

from __future__ import annotations

import functools
import math
import pickle
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.matrices import to_matrix
from basketlens.functions.numeric import to_double_array, uniform_hash

ROWS_PER_BLOCK = 2_048
# Maximum size of a binary cell of packed rows; a larger row gets its own cell. Spark sends a Python worker 10,000
# cells per Arrow batch, so this limits worker memory to a few megabytes regardless of partition size.
_BYTES_PER_CELL = 512
# Tree-reduce fan-in: executors merge partial results in groups of this size until at most this many remain.
FAN_IN = 32
# Below this many rows per core, a table has too few files to keep all cores busy. It is then repartitioned
# across as many cores as can each get enough values to justify the task overhead.
_SPREAD_BELOW_ROWS_PER_CORE = 250_000
_MIN_VALUES_PER_TASK = 125_000
# A larger table is repartitioned if skew would make each pass slower than with even partitions by this factor.
_MAX_IMBALANCE = 1.15
BALANCE_FROM_ROWS_PER_CORE = 250_000
_MAX_VALUES_PER_TASK = 32_000_000

T = TypeVar("T")
Statistics = tuple[Any, ...]
Kernel = Callable[["Block"], Statistics]
# A fit is a generator that yields a kernel to sum over all rows, receives the sums, and finally returns its model.
Fit = Generator[Kernel, Statistics, T]
# Decodes a batch of binary cells into mergeable partial results.
Decoder = Callable[[pa.Array], Iterator[T]]


class EmptyTrainingSetError(ValueError):
    """Raised when a model is fitted on an empty dataset."""


class Block:
    """An in-memory batch of rows: a feature matrix plus ``extras``, such as targets, keyed by column name."""

    def __init__(
        self, rows: np.ndarray, extras: Mapping[str, np.ndarray] | None = None
    ) -> None:
        self.rows = rows
        self.extras = extras or {}

    @functools.cached_property
    def affine(self) -> np.ndarray:
        """The transposed design matrix: an intercept row of ones followed by the features, one column per sample."""
        return np.vstack([np.ones(len(self.rows)), np.ascontiguousarray(self.rows.T)])

    @functools.cached_property
    def largest(self) -> np.ndarray:
        """The maximum absolute value of each sample in ``affine``."""
        return np.abs(self.affine).max(axis=0)

    @functools.cached_property
    def products(self) -> np.ndarray:
        """The upper-triangular pairwise products of the ``affine`` terms; quadratic forms are linear in these."""
        n_terms, n_rows = self.affine.shape
        products = np.empty((n_terms * (n_terms + 1) // 2, n_rows))
        for i, chunk in enumerate(np.split(products, np.cumsum(range(n_terms, 1, -1)))):
            np.multiply(self.affine[i], self.affine[i:], out=chunk)
        return products

    @functools.cached_property
    def powers(self) -> np.ndarray:
        """The intercept, the features and their squares, i.e. ``products`` without the interaction terms."""
        return np.vstack([self.affine, np.square(self.affine[1:])])

    @functools.cached_property
    def product_sums(self) -> np.ndarray:
        """The sum of ``products`` over all samples, computed without materializing them."""
        return (self.affine @ self.affine.T)[np.triu_indices(len(self.affine))]

    def sum(self, kernels: Sequence[Kernel]) -> list[Statistics]:
        return [kernel(self) for kernel in kernels]


def to_symmetric_matrices(sums: np.ndarray) -> np.ndarray:
    """Expand each row of upper-triangular ``Block.products`` sums into a full symmetric matrix."""
    size = math.isqrt(2 * sums.shape[-1])
    row_idx, col_idx = np.triu_indices(size)
    matrices = np.empty((len(sums), size, size))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = sums
    return matrices


def reduce_blocks(
    table: DataFrame,
    features: Sequence[str],
    extras: Sequence[str],
    kernel: Callable[[Block], T],
    merge: Callable[[T, T], T],
) -> T:
    """Apply a kernel to every block in a single scan and merge the results, which must be of fixed size."""
    packed = _pack_blocks(table, features, extras)
    return _reduce_packed_blocks(
        packed,
        packed.rdd.getNumPartitions(),
        _make_block_decoder(kernel, features, extras),
        merge,
    )


class FeatureBlocks:
    """Context manager that caches a table as packed blocks. The table must not contain missing values."""

    def __init__(
        self,
        table: DataFrame,
        key: str,
        features: Sequence[str],
        extras: Sequence[str] = (),
    ) -> None:
        sizes = sorted(
            table.groupBy(F.spark_partition_id())
            .count()
            .toArrow()["count"]
            .to_pylist(),
            reverse=True,
        )
        self.n_rows = sum(sizes)
        if not self.n_rows:
            raise EmptyTrainingSetError("There are no rows to learn from")
        self.points = table.select(
            F.col(key).alias("id"), to_double_array(features).alias("point")
        )
        self._columns = (features, extras)

        n_cores = table.sparkSession.sparkContext.defaultParallelism
        if self.n_rows < n_cores * _SPREAD_BELOW_ROWS_PER_CORE:
            max_partitions = math.ceil(
                self.n_rows * len(features) / _MIN_VALUES_PER_TASK
            )
            table = table.repartition(min(n_cores, max_partitions), key)
        elif self.n_rows >= n_cores * BALANCE_FROM_ROWS_PER_CORE and _is_skewed(
            sizes, n_cores
        ):
            n_waves = math.ceil(
                self.n_rows * len(features) / (n_cores * _MAX_VALUES_PER_TASK)
            )
            table = table.repartition(n_waves * n_cores, key)
        self._packed = _pack_blocks(table, features, extras).persist()
        self._n_tasks = self._packed.rdd.getNumPartitions()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def sum(self, kernels: Sequence[Kernel]) -> list[Statistics]:
        """Sum each kernel's statistics over all rows in a single pass."""
        decode = _make_block_decoder(lambda block: block.sum(kernels), *self._columns)
        return _reduce_packed_blocks(
            self._packed, self._n_tasks, decode, _add_statistics
        )

    def sample(self, size: int, salt: str, seed: int) -> Block:
        """Sample at most ``size`` rows by key hash, so that the result is independent of partitioning."""
        hashed_df = self.points.withColumn("draw", uniform_hash(salt, seed, "id"))
        sampled_df = (
            hashed_df.filter(F.col("draw") < 2 * size / self.n_rows)
            .orderBy("draw")
            .limit(size)
        )
        return Block(to_matrix(sampled_df.toArrow()["point"]))


def fit_jointly(data: FeatureBlocks | Block, fits: Sequence[Fit[T]]) -> list[T]:
    """Advance all unfinished fits by one step per pass, and return their models in order."""
    models: dict[int, T] = {}
    sums: dict[int, Any] = dict.fromkeys(range(len(fits)))
    while True:
        kernels = {}
        for index, statistics in sums.items():
            try:
                kernels[index] = fits[index].send(statistics)
            except StopIteration as stop:
                models[index] = stop.value
        if not kernels:
            return [models[index] for index in range(len(fits))]
        sums = dict(zip(kernels, data.sum(list(kernels.values()))))


def _is_skewed(sizes_desc: Sequence[int], n_cores: int) -> bool:
    """Check for partition skew, assuming that each wave of tasks takes as long as its largest partition."""
    return n_cores * sum(sizes_desc[::n_cores]) > _MAX_IMBALANCE * sum(sizes_desc)


def _pack_blocks(
    table: DataFrame, features: Sequence[str], extras: Sequence[str]
) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_matrix(batch.column(0))
            cell_bytes = max(1, _BYTES_PER_CELL // rows[0].nbytes) * rows[0].nbytes
            offsets = np.append(
                np.arange(0, rows.nbytes, cell_bytes), rows.nbytes
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows)]
            yield pa.record_batch(
                {"block": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)}
            )

    return table.select(
        to_double_array([*features, *extras]).alias("values")
    ).mapInArrow(pack, "block binary")


def _make_block_decoder(
    kernel: Callable[[Block], T], features: Sequence[str], extras: Sequence[str]
) -> Decoder[T]:
    def decode(cells: pa.Array) -> Iterator[T]:
        _, offsets, data = (cells := cells.cast(pa.large_binary())).buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [cells.offset, cells.offset + len(cells)]
        ].tolist()
        values = np.frombuffer(data[start:end]).reshape(-1, len(features) + len(extras))
        for chunk in np.array_split(values, math.ceil(len(values) / ROWS_PER_BLOCK)):
            feature_values, extra_values = np.hsplit(chunk, [len(features)])
            yield kernel(Block(feature_values, dict(zip(extras, extra_values.T))))

    return decode


def _unpickle(cells: pa.Array) -> Iterator[Any]:
    return (pickle.loads(cell.as_py()) for cell in cells)


def _reduce_packed_blocks(
    packed: DataFrame, n_tasks: int, decode: Decoder[T], merge: Callable[[T, T], T]
) -> T:
    partials = _merge_per_partition(packed, decode, merge)
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        repartitioned = partials.withColumn(
            "task", F.spark_partition_id()
        ).repartitionById(n_tasks, "task")
        partials = _merge_per_partition(repartitioned, _unpickle, merge)
    # Unlike collect(), toArrow() raises an error if the transfer is truncated.
    results = [
        pickle.loads(partial) for partial in partials.toArrow()["partial"].to_pylist()
    ]
    if not results:
        raise EmptyTrainingSetError("There are no rows to learn from")
    return functools.reduce(merge, results)


def _merge_per_partition(
    table: DataFrame, decode: Decoder[T], merge: Callable[[T, T], T]
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (result for batch in batches for result in decode(batch.column(0)))
        if (first := next(results, None)) is not None:
            yield pa.record_batch(
                {"partial": [pickle.dumps(functools.reduce(merge, results, first))]}
            )

    return table.mapInArrow(reduce_partition, "partial binary")


def _add_statistics(
    left: list[Statistics], right: list[Statistics]
) -> list[Statistics]:
    return [
        tuple(map(np.add, left_stats, right_stats))
        for left_stats, right_stats in zip(left, right)
    ]
