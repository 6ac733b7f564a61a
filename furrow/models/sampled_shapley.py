"""Model-agnostic Shapley value estimation by permutation sampling.

Each row is paired with a few background rows. Their feature values are replaced with the row's own
one at a time, following a random permutation and its reverse, and each change in the prediction is
attributed to the replaced feature (Strumbelj and Kononenko, 2014). Cost is linear in the row count.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from furrow.functions.sql import array
from furrow.operators.ordered import number_rows
from furrow.settings import SEED
from furrow.sources.scratch import materialize

PARTNERS_PER_ROW = 16


def with_sampled_shapley_values(
    df: DataFrame, predict: Callable[[DataFrame], DataFrame], n_features: int
) -> DataFrame:
    """Add a ``shapley_values`` array column, estimated from the ``encoded`` feature array."""
    hashed_df = df.withColumn("_draw", xxhash64("encoded"))
    indexed_df, n_rows = number_rows(hashed_df, ["_draw"], "_row")
    rng = np.random.default_rng(SEED)
    samples = []
    for shift in range(1, PARTNERS_PER_ROW + 1):
        permutation = rng.permutation(n_features)
        for order in (permutation, n_features - 1 - permutation):
            samples.append(
                f"struct({shift} AS shift, {array(map(str, order), 'INT')} AS turn)"
            )

    perturbed_sql = "transform(encoded, (own, i) -> IF(turn[i] < step, own, other[i]))"
    perturbed_df = (
        indexed_df.selectExpr("_row", "encoded", f"inline(array({', '.join(samples)}))")
        .withColumn("partner", expr(f"(_row + shift) % {max(n_rows, 1)}"))
        .join(indexed_df.selectExpr("_row AS partner", "encoded AS other"), "partner")
        .withColumn("step", expr(f"explode(sequence(0, {n_features}))"))
        .selectExpr("_row", "turn", "step", f"{perturbed_sql} AS encoded")
    )
    shapley_sql = array(
        f"sum((int(step = turn[{i}] + 1) - int(step = turn[{i}])) * y_pred) / {len(samples)}"
        for i in range(n_features)
    )
    shapley_df = (
        predict(perturbed_df)
        .groupBy("_row")
        .agg(expr(f"{shapley_sql} AS shapley_values"))
    )
    return materialize(indexed_df.join(shapley_df, "_row").drop("_row", "_draw"))
