"""Equal-width bin counts for histograms, scatter plots and pair plots.

Input columns must not contain nulls. Each operator scans them twice, first to compute their ranges.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from furrow.functions.sql import array, number, quote_identifier, string_array_sql
from furrow.operators.partials import as_matrix

N_BINS = 10

# Limits memory for joint counts: each task holds the count matrix for one pair of blocks.
BINS_PER_BLOCK = 1000


@dataclass(frozen=True)
class Bins:
    """Column ranges, each split into ``count`` equal-width bins. The last bin is right-inclusive.

    Instance methods return SQL for the column at ``index_sql``, which is itself a SQL expression.
    """

    columns: Sequence[str]
    lows: Sequence[float]
    spans: Sequence[float]
    count: int

    @classmethod
    def over(cls, df: DataFrame, columns: Sequence[str], n_bins: int) -> "Bins":
        """Compute bins from each column's range, padding constant columns by 0.5 on each side."""
        if n_bins < 1:
            raise ValueError(f"At least one bin is needed, not {n_bins}")
        bounds = (
            _unpivot_columns(df, columns)
            .groupBy("slot")
            .agg(F.min("value"), F.max("value"))
        )
        lows = [0.0] * len(columns)
        spans = [1.0] * len(columns)
        for index, low, high in bounds.collect():
            padding = 0.5 if low == high else 0.0
            lows[index], spans[index] = low - padding, (high + padding) - (
                low - padding
            )
        return cls(columns, lows, spans, n_bins)

    def name(self, index_sql: str) -> str:
        """Return SQL for the column name."""
        return f"{string_array_sql(self.columns)}[{index_sql}]"

    def bin_no(self, index_sql: str, value: str) -> str:
        """Return SQL for the index of the bin containing ``value``."""
        low, span = self._range(index_sql)
        return (
            f"least(int({self.count} * ({value} - {low}) / {span}), {self.count - 1})"
        )

    def edge(self, index_sql: str, bin_no: str) -> str:
        """Return SQL for the lower edge of a bin."""
        low, span = self._range(index_sql)
        return f"{low} + ({bin_no}) * {span} / {self.count}"

    def _range(self, index_sql: str) -> list[str]:
        return [
            f"{array(map(number, values))}[{index_sql}]"
            for values in (self.lows, self.spans)
        ]


def histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Compute bin edges and counts for each column, including empty bins."""
    bins = Bins.over(df, columns, n_bins)
    counts_sql = array(
        (f"count_if(bin_no = {bin_no})" for bin_no in range(n_bins)), "BIGINT"
    )
    return (
        _unpivot_columns(df, columns)
        .withColumn("bin_no", expr(bins.bin_no("slot", "value")))
        .groupBy("slot")
        .agg(expr(f"{counts_sql} AS counts"))
        .selectExpr("slot", "posexplode(counts) AS (bin_no, n)")
        .selectExpr(
            f"{bins.name('slot')} AS column_name",
            "bin_no",
            f"{bins.edge('slot', 'bin_no')} AS bin_low",
            f"{bins.edge('slot', 'bin_no + 1')} AS bin_high",
            "n",
        )
    )


def target_by_bin(
    df: DataFrame, columns: Sequence[str], target: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute the row count and target mean, min and max for each column's non-empty bins."""
    bins = Bins.over(df, columns, n_bins)
    agg_exprs = [
        expr(f"{stat}({quote_identifier(target)}) AS {stat}_target")
        for stat in ("mean", "min", "max")
    ]
    return (
        _unpivot_columns(df, columns, quote_identifier(target))
        .groupBy("slot", expr(f"{bins.bin_no('slot', 'value')} AS bin_no"))
        .agg(expr("count(*) AS n"), *agg_exprs)
        .selectExpr(f"{bins.name('slot')} AS column_name", "* EXCEPT (slot)")
    )


def joint_counts(
    df: DataFrame, columns: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Compute a 2D histogram for each column pair (``column_a < column_b``), omitting empty cells.

    Each task counts all pairs between two column blocks by multiplying their one-hot bin matrices,
    which avoids exploding the rows by the number of column pairs.
    """
    bins = Bins.over(df, sorted(columns), n_bins)
    blocks = batched(range(len(columns)), max(1, BINS_PER_BLOCK // n_bins))
    partial_counts = [
        _count_bin_pairs(df, bins, *pair)
        for pair in combinations_with_replacement(blocks, 2)
    ]
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy("a", "b")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            f"{bins.name(f'a DIV {n_bins}')} AS column_a",
            f"{bins.name(f'b DIV {n_bins}')} AS column_b",
            f"int(a % {n_bins}) AS bin_a",
            f"int(b % {n_bins}) AS bin_b",
            "n",
        )
    )


def _count_bin_pairs(
    df: DataFrame, bins: Bins, block_a: Sequence[int], block_b: Sequence[int]
) -> DataFrame:
    """Count per-partition co-occurrences of bins ``a < b`` between two column blocks."""

    def one_hot_encode(values: pa.Array, block: Sequence[int]) -> np.ndarray:
        bin_indices = bins.count * (as_matrix(values) - np.take(bins.lows, block))
        bin_indices = np.minimum(
            (bin_indices / np.take(bins.spans, block)).astype(int), bins.count - 1
        )
        return np.eye(bins.count)[bin_indices].reshape(len(values), -1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(block_a) * bins.count, len(block_b) * bins.count))
        for batch in filter(len, batches):
            counts += one_hot_encode(batch[0], block_a).T @ one_hot_encode(
                batch[1], block_b
            )
        start_a = block_a[0] * bins.count
        start_b = block_b[0] * bins.count
        a, b = np.nonzero(np.triu(counts, 1 + start_a - start_b))
        yield pa.record_batch(
            {"a": start_a + a, "b": start_b + b, "n": counts[a, b].astype(int)}
        )

    block_exprs = [
        array(quote_identifier(bins.columns[index]) for index in block)
        for block in (block_a, block_b)
    ]
    return (
        df.selectExpr(*block_exprs)
        .toDF("a", "b")
        .mapInArrow(count_partition, "a LONG, b LONG, n LONG")
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    return df.selectExpr(
        *passthrough_columns,
        f"posexplode({array(map(quote_identifier, columns))}) AS (slot, value)",
    )
