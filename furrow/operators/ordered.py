"""Row numbers, running aggregates and ranks that avoid sorting a whole group in one task.

Rows are split into range partitions of similar size. Each partition is scanned independently,
then adjusted by the aggregate of the preceding partitions (a parallel prefix scan).
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from furrow.functions.sql import array, number, quote_identifier
from furrow.sources.scratch import materialize

# SQL that combines a partition-local running aggregate with the carry from preceding partitions.
_CARRY_RULES = {
    "sum": "coalesce(_local + _carry, _local, _carry)",
    "min": "least(_local, _carry)",
    "max": "greatest(_local, _carry)",
}


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Number rows from 0 in the given order. Return the materialized DataFrame and row count."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
    )
    # The ID's lower 33 bits hold the row index within the partition; the rest, the partition ID.
    partition_id = f"int(shiftright({quote_identifier(output_col)}, 33))"
    local_index = f"({quote_identifier(output_col)} & {2**33 - 1})"
    sizes = dict(partitioned_df.groupBy(expr(partition_id)).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    global_index = expr(
        f"{array(map(str, offsets), 'BIGINT')}[{partition_id}] + {local_index}"
    )
    return partitioned_df.withColumn(output_col, global_index), offsets[-1]


def with_running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value_expr: str,
    agg_func: str = "sum",
) -> DataFrame:
    """Add a running sum, min or max of the SQL expression ``value_expr`` within each group.

    Group keys must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    local_keys = [*group_by, "_slice"]
    agg_expr = expr(f"{agg_func}({value_expr})")

    carry_window = Window.partitionBy(*group_by).orderBy("_slice")
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = partitioned_df.groupBy(local_keys).agg(agg_expr.alias("_total"))
    carry_df = carry_df.select(
        *local_keys, expr(f"{agg_func}(_total)").over(carry_window).alias("_carry")
    )
    # Each partition boundary splits at most one group, so there are fewer carries than partitions.
    carry_df = broadcast(carry_df.filter("_carry IS NOT NULL"))

    local_window = Window.partitionBy(local_keys).orderBy(*order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned_df.withColumn("_local", agg_expr.over(local_window))
        .join(carry_df, local_keys, "left")
        .selectExpr(
            *map(quote_identifier, df.columns),
            f"{_CARRY_RULES[agg_func]} AS {quote_identifier(output_col)}",
        )
    )


def with_descending_rank(
    df: DataFrame,
    group_by: Sequence[str],
    key_col: str,
    score_col: str,
    output_col: str,
    tolerance: float,
) -> DataFrame:
    """Add a rank: 1 plus the number of scores in the group greater by more than ``tolerance``.

    Each row is exploded into a counting row at its score and a probe row at its score plus the
    tolerance. The running count at the probe gives the rank. Null scores get a null rank.
    ``key_col`` identifies a row within its group, so many tied scores can span several partitions.
    """
    score_col = quote_identifier(score_col)
    exploded_df = df.selectExpr(
        "*",
        f"""inline(array(struct(-{score_col} AS _at, 1 AS _rival),
                         struct(-({score_col} + {number(tolerance)}) AS _at, 0 AS _rival)))""",
    )
    increment = "IF(_at IS NULL, 0, _rival)"
    counts = with_running(
        exploded_df, group_by, ["_at", "_rival", key_col], output_col, increment
    )
    rank = expr(
        f"IF({score_col} IS NULL, NULL, int({quote_identifier(output_col)} + 1))"
    )
    return (
        counts.filter("_rival = 0").withColumn(output_col, rank).drop("_at", "_rival")
    )
