"""Shared Spark helpers for the text operators: batching, row keys and intermediate tables."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.llm.arrays import chunk_slices
from furrow.sources.scratch import new_scratch_dir

# Approximate amount of text a task processes at a time. A larger document is processed whole.
BLOCK_BYTES = 2 * 2**20

ROW_KEY = ["row_id", "row_variant"]
ROW_KEY_SCHEMA = "row_id BIGINT, row_variant INT"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches into non-empty blocks with about ``max_bytes`` in a string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_slices(sizes, max_bytes))


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns, cast to ``schema``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(filter(len, batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split ``df`` into blocks of about ``max_bytes`` in ``column`` and apply ``func`` to each."""
    return map_batches(
        df, lambda batches: map(func, split_batches(batches, column, max_bytes)), schema
    )


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns ``func`` computes per block of texts, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    docs = docs.drop(*added_schema.names)
    output_schema = StructType(docs.schema.fields + added_schema.fields)
    return map_blocks(
        docs, lambda block: [*block.columns, *func(block["text"])], output_schema
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return docs.select(
        docs["doc_id"].cast("long"), docs["text"].cast("string"), *extra_cols
    )


def row_key(docs: DataFrame) -> list[Column]:
    """Return two non-null key columns that identify documents even with null or duplicate ids.

    The key depends only on row content, so it is stable across task retries. Rows with the same id
    and text share a key.
    """
    row_id = coalesce(docs["doc_id"].cast("long"), xxhash64(docs["text"]))
    return [row_id.alias("row_id"), F.hash(docs["text"]).alias("row_variant")]


def held_out(modulus: int) -> Column:
    """Flag a document as held out from training if its id's CRC-32 is divisible by ``modulus``.

    Documents with a null id are never held out.
    """
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % modulus
    return remainder.eqNullSafe(0)


def write_and_reload(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    ``path`` defaults to a shared scratch directory. Unlike a checkpoint, the table is compressed
    and supports column pruning in later steps.
    """
    path = path or new_scratch_dir(df.sparkSession)
    df.write.option("parquet.block.size", 32 * 2**20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class, which executors may be unable to import."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
