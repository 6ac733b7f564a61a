"""Quality label resolution and bounded sampling of labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64


def resolve_labels(labels: DataFrame, column: str = "quality") -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id`` by majority vote.

    Null ids and values other than 0 or 1 are ignored. A tie leaves the document unlabelled.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
    positive_rates = valid_labels.groupBy("doc_id").agg(avg(column).alias("share"))
    return positive_rates.filter("share != 0.5").selectExpr(
        "doc_id", "int(share > 0.5) AS label"
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Sample up to ``max_ids`` labelled ids and return their distinct rows.

    Adds ``label`` and the sampling key ``draw``. The key is a hash of the id, so the sample does
    not depend on partitioning or retries.
    """
    sampled_labels = (
        labels.withColumn("draw", xxhash64("doc_id")).orderBy("draw").limit(max_ids)
    )
    return df.join(broadcast(sampled_labels), "doc_id").distinct()
