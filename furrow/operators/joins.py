"""Broadcast and salted joins between a large, possibly skewed fact table and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from furrow.functions.sql import quote_identifier
from furrow.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

# Estimated size of a lookup row with a few IDs, names and coordinates.
NARROW_ROW_BYTES = 128

# Keys exceeding this many narrow rows, or the equivalent in bytes, are split across tasks.
ROWS_PER_TASK = 2_000_000

# Hot keys are tracked by hash bucket, which bounds the table size regardless of their number.
SALT_SLOTS = 2**20


def fits_broadcast(
    lookup: DataFrame, at_most: int | None = None, extra_bytes: int = 0
) -> bool:
    """Return whether the lookup table is small enough to broadcast.

    ``at_most`` is a known upper bound on the row count, which may avoid a ``count()``.
    ``extra_bytes`` is the size of each row in excess of ``NARROW_ROW_BYTES``.
    """
    max_rows = BROADCAST_BYTES // (NARROW_ROW_BYTES + extra_bytes)
    return (at_most is not None and at_most <= max_rows) or lookup.count() <= max_rows


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
    extra_bytes: int = 0,
    fact_bytes: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting the lookup if it fits, else salting."""
    if fits_broadcast(lookup, at_most, extra_bytes):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, fact_bytes)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    fact_bytes: Column | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys in ``facts`` and replicating only their lookup rows."""
    salting = Salting.of(facts, on, fact_bytes)
    return (
        salting.deal(facts)
        .join(salting.repeat(lookup), salting.keys, how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class Salting:
    """Salting plan that records the number of salt values for each hot join key.

    Once salted, a table can be joined on ``keys`` to several lookups with a single shuffle.
    """

    keys: list[str]
    slot: Column
    hot_slots: DataFrame

    @classmethod
    def of(
        cls, facts: DataFrame, on: Sequence[str], fact_bytes: Column | None = None
    ) -> "Salting":
        """Compute salt counts per key. ``fact_bytes`` is the row size above ``NARROW_ROW_BYTES``."""
        key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in on))
        n_rows = weighted_count = count("*")
        if fact_bytes is not None:
            weighted_count = n_rows + zeroifnull(F.sum(fact_bytes)) / NARROW_ROW_BYTES
        n_salts = least(n_rows, ceil(weighted_count / ROWS_PER_TASK)).cast("int")
        hot_buckets = (
            facts.groupBy(key_hash.alias("_hash"))
            .agg(n_salts.alias("_salts"))
            .filter("_salts > 1")
            .groupBy(pmod("_hash", lit(SALT_SLOTS)).alias("_slot"))
            .agg(F.max("_salts").alias("_salts"))
        )
        bucket = pmod(key_hash, lit(SALT_SLOTS)).alias("_slot")
        return cls([*on, "_salt"], bucket, materialize(hot_buckets))

    def deal(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row one of its join key's ``_salt`` values."""
        # The salt is independent of row order, so task retries assign the same values.
        # Including the partition ID spreads exact duplicate rows across salts.
        atomic_columns = [
            quote_identifier(f.name)
            for f in facts.schema
            if isinstance(f.dataType, AtomicType)
        ]
        row_hash_sql = f"xxhash64({', '.join(atomic_columns)}, spark_partition_id())"
        return self._with_salt(
            facts, f"IF(_salts IS NULL, 0, int(pmod({row_hash_sql}, _salts)))"
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row for every ``_salt`` value of its join key."""
        return self._with_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")

    def _with_salt(self, df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.select("*", self.slot).join(
            broadcast(self.hot_slots), "_slot", "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop(
            "_slot", "_salts"
        )
