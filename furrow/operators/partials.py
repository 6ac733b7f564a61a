"""Tree aggregation of NumPy arrays, for aggregates that are too wide for Spark SQL columns.

Each task reduces its Arrow batches to one partial aggregate per key. The partials are then merged
in stages with bounded fan-in, so no task receives one from every partition, and only the final
array for each key is collected to the driver.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.operators.parallelism import n_partitions

FAN_IN = 32

_PARTIALS_SCHEMA = "key BIGINT, source BIGINT, summary BINARY"

Summarise = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, one row per array."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def to_binary(values: np.ndarray) -> bytes:
    """Serialize an array, including its dtype and shape, for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def from_binary(payload: bytes) -> np.ndarray:
    """Deserialize an array written by :func:`to_binary`."""
    return np.load(io.BytesIO(payload))


def aggregate_batches(
    df: DataFrame, summarize: Summarise, merge: Merge = np.add
) -> dict[int, np.ndarray]:
    """Apply ``summarize`` to each Arrow batch and merge the results by key.

    The number of keys and the size of each summary must not grow with the row count.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            for key, summary in summarize(batch):
                totals[key] = merge(totals[key], summary) if key in totals else summary
        for key, total in totals.items():
            yield _to_partial_batch(key, TaskContext.get().partitionId(), total)

    partials = df.mapInArrow(aggregate_partition, _PARTIALS_SCHEMA)
    n_sources = n_partitions(df)
    while n_sources > FAN_IN:
        n_sources = math.ceil(n_sources / FAN_IN)
        partials = _merge_partials(n_sources, partials, merge)
    merged_df = _merge_partials(1, partials, merge)
    return {row.key: from_binary(row.summary) for row in merged_df.collect()}


def _merge_partials(n_targets: int, partials: DataFrame, merge: Merge) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        key = group["key"][0].as_py()
        target = group["target"][0].as_py()
        # Merge in a fixed order to keep floating-point sums deterministic.
        summaries = group.sort_by("source")["summary"]
        total = reduce(merge, (from_binary(summary.as_py()) for summary in summaries))
        return pa.table(_to_partial_batch(key, target, total))

    groups = partials.withColumn("target", expr(f"source % {n_targets}")).groupBy(
        "key", "target"
    )
    return groups.applyInArrow(merge_group, _PARTIALS_SCHEMA)


def _to_partial_batch(key: int, source: int, summary: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [int(key)], "source": [source], "summary": [to_binary(summary)]}
    )
