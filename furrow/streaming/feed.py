"""Helpers for streaming an input table and processing its micro-batches exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from furrow.sources import files
from furrow.sources.schemas import SCHEMAS
from furrow.sources.stored_table import StoredTable

# Maximum files per micro-batch, which limits how much of a backlog is reprocessed after a failure.
FILES_PER_BATCH = 2000


def read_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema by default."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern can match a single file, whereas a plain path must be a directory.
    return reader.parquet(files.join(data_dir, f"{{{name}.parquet}}"))


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Run a streaming query until all available data is processed."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_idempotent_batch_handler(
    table: StoredTable, process_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Make ``process_batch`` idempotent. It must commit to ``table`` with the batch ID as the position.

    On restart, Spark replays the last batch. If that batch is already committed, it is written to
    the ``noop`` sink instead, so that any upstream state is still rebuilt.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists and batch_id < table.position:
            raise RuntimeError("The stored table is ahead of the stream's checkpoint")
        if table.position == batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    return handle_batch
