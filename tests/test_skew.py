"""Test the operators that mitigate data skew by distributing a hot key across tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import octet_length, spark_partition_id

from furrow.operators.joins import Salting, fits_broadcast, join_lookup
from furrow.operators.ordered import number_rows, with_descending_rank, with_running
from furrow.operators.partials import aggregate_batches
from furrow.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where over half the rows have key 0 and some have a null key."""
    key_expr = "IF(id % 2 = 0, 0, nullif(id % 9, 8)) AS key"
    return spark.range(0, 1200, 1, 4).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return create_small_dataframe(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key LONG, name STRING"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, facts, lookup, how):
    salted_df = join_lookup(facts, lookup, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_join_distributes_hot_key_across_partitions(as_if_large, facts, lookup):
    joined_df = join_lookup(facts, lookup, ["key"]).where("key = 0")
    row_fractions = (
        joined_df.select(spark_partition_id()).toPandas().value_counts(normalize=True)
    )
    assert row_fractions.max() < 0.4


def test_salts_all_hot_keys_when_they_outnumber_salt_slots(
    spark, as_if_large, facts, monkeypatch
):
    monkeypatch.setattr("furrow.operators.joins.SALT_SLOTS", 2)
    joined_df = join_lookup(facts, spark.range(8).selectExpr("int(id) AS key"), ["key"])
    joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(joined_pdf) == facts.dropna().count()
    assert joined_pdf.groupby("key").task.nunique().min() > 1


def test_wide_rows_are_salted_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr("furrow.operators.joins.ROWS_PER_TASK", 100)
    rows = [(0, "x" * 128 * 19)] * 20 + [(1, None)] * 20 + [(2, "x" * 128 * 500)]
    df = create_small_dataframe(spark, rows, "key INT, body STRING")
    salting = Salting.of(df, ["key"], octet_length("body"))
    salt_counts_df = salting.repeat(df.select("key").distinct()).groupBy("key").count()
    assert collect_sorted_rows(salt_counts_df) == [(0, 4), (1, 1), (2, 1)]


def test_fits_broadcast_enforces_size_limit(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(1000), extra_bytes=10**6)
    assert not fits_broadcast(spark.range(10**7), at_most=10**8)


def test_row_numbers_are_consecutive_across_partitions(as_if_large, facts):
    numbered_df, n_rows = number_rows(facts, ["key", "id"], "place")
    assert n_rows == 1200
    assert [row_num for _, _, row_num in collect_sorted_rows(numbered_df)] == list(
        range(1200)
    )
    assert number_rows(facts.limit(0), ["id"], "place")[1] == 0


@pytest.mark.parametrize("how", ["sum", "min", "max"])
def test_running_aggregate_accumulates_across_partitions(as_if_large, facts, how):
    df = facts.dropna().selectExpr("*", "IF(id % 5 = 0, NULL, id * 37 % 1009) AS v")
    result_df = with_running(df, ["key"], ["id"], "so_far", "v", how)
    expected_df = df.selectExpr("*", f"{how}(v) OVER (PARTITION BY key ORDER BY id)")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_rank_ties_within_tolerance_are_not_transitive(spark, as_if_large):
    scores = [5.0, 4.4, 3.8, 3.8, None, 1.0]
    df = create_small_dataframe(
        spark, [(0, *row) for row in enumerate(scores)], "g INT, id INT, s DOUBLE"
    )
    ranked_df = with_descending_rank(df, ["g"], "id", "s", "rank", tolerance=1.0)
    assert [rank for _, rank in collect_sorted_rows(ranked_df, "id", "rank")] == [
        1,
        1,
        2,
        2,
        None,
        5,
    ]


def test_partial_aggregates_merge_in_multiple_stages(spark, as_if_large):
    def aggregate_by_parity(batch):
        ids = pd.Series(batch["id"])
        return [
            (key, np.array([len(group), group.sum()]))
            for key, group in ids.groupby(ids % 2)
        ]

    sums = aggregate_batches(spark.range(0, 1000, 1, 11), aggregate_by_parity)
    assert {key: list(total) for key, total in sums.items()} == {
        0: [500, 249500],
        1: [500, 250000],
    }
