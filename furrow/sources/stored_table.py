"""A partitioned Parquet table with atomic commits whose cost is proportional to the batch size.

Each batch is written to new directories. A small manifest, written last, lists the directories in
the table and records the input offset. A failure before that leaves the previous version intact.

Upserts are merge-on-read and do not rewrite existing data. Once a partition has accumulated too
many directories, the newest ones are compacted together with older ones of similar size.
"""

import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from furrow.functions.sql import array, quote_identifier
from furrow.sources import files
from furrow.sources.scratch import materialize

FOLDERS_PER_PARTITION = 8

# Batches aggregated on write target ROWS_PER_WRITER rows per task. Spark must sort a shuffle with
# more than MAX_UNSORTED_TARGETS partitions, so tasks first grow up to MAX_ROWS_PER_WRITER rows.
ROWS_PER_WRITER = 500_000
MAX_ROWS_PER_WRITER = 3_500_000
MAX_UNSORTED_TARGETS = 200

# Maximum size of the Bloom filter for keys that may need merging, in blocks of 64-bit words.
KEY_BLOCKS = 2**18
WORDS_PER_BLOCK = 16

Partitions = dict[str, list[str]]


@dataclass(frozen=True)
class MergeSpec:
    """Merge rows by grouping on ``keys``, applying SQL ``aggregates`` and selecting ``columns``.

    The merge must be associative: merging partial results must produce the same row.
    """

    keys: Sequence[str]
    aggregates: Sequence[str]
    columns: Sequence[str] = ("*",)

    def __call__(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.keys)
            .agg(*map(expr, self.aggregates))
            .selectExpr(*self.columns)
        )


def build_overwrite_merge(keys: Sequence[str], columns: Sequence[str]) -> MergeSpec:
    """Build a merge spec that keeps the latest version of each key."""
    row_struct = f"struct({', '.join(map(quote_identifier, columns))})"
    return MergeSpec(keys, [f"max_by({row_struct}, _version) AS _row"], ["_row.*"])


class StoredTable:
    """A versioned Parquet table at ``root``. Concurrent writers are not supported.

    ``partition_by`` is an integer-valued SQL expression, such as a year.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str = "0") -> None:
        self._spark = spark
        self._root = root
        self._partition = expr(f"coalesce(bigint({partition_by}), 0)")
        self._version, manifest = files.read_latest_version(
            spark, files.join(root, "manifests")
        )
        self._manifest = manifest or {
            "position": None,
            "schema": None,
            "partitions": {},
        }

    @property
    def exists(self) -> bool:
        """Whether any batch, even an empty one, has been committed."""
        return self._version > 0

    @property
    def position(self) -> Any:
        """The input offset recorded by the latest commit."""
        return self._manifest["position"]

    def read(self, beside: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        If ``beside`` is given, prune the scan to the partitions its rows map to.
        """
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been loaded into {self._root}")
        partitions = self._manifest["partitions"]
        if beside is not None:
            values = beside.select(self._partition).distinct().collect()
            names = {f"part={value}" for [value] in values}
            partitions = {name: partitions[name] for name in names & set(partitions)}
        return self._merged(partitions, self._manifest)

    def superseded_folders(self) -> list[str]:
        """List the unreferenced directories left by compactions and interrupted runs.

        This class never deletes them, since a reader may still be using them. They are safe to
        delete when no job is running.
        """
        active_dirs = set(chain.from_iterable(self._manifest["partitions"].values()))
        return [
            files.join(self._root, "data", batch_dir, name)
            for batch_dir in files.list_names(
                self._spark, files.join(self._root, "data")
            )
            for name in files.list_names(
                self._spark, files.join(self._root, "data", batch_dir)
            )
            if f"data/{batch_dir}/{name}" not in active_dirs
        ]

    def append(self, batch_df: DataFrame, position: Any = None) -> None:
        """Append a batch to the table."""
        self._commit(self._with(self._write(batch_df)), batch_df.schema, position)

    def append_distinct(
        self, batch_df: DataFrame, timestamp_col: str, position: Any = None
    ) -> None:
        """Deduplicate a batch and append the rows not already in the table. Nulls compare equal.

        ``timestamp_col`` must be non-null and increase over time. Only existing rows within the
        batch's timestamp range are compared, so Parquet can skip nearly all the others.
        """
        columns = list(map(quote_identifier, batch_df.columns))
        df = batch_df.withColumn("_known", lit(False))
        if self._manifest["partitions"]:
            bounds = batch_df.select(
                F.min(timestamp_col).cast("string"), F.max(timestamp_col).cast("string")
            ).first()
            existing_df = self.read(beside=batch_df).filter(
                col(timestamp_col).between(*bounds)
            )
            df = df.unionByName(existing_df.selectExpr(*columns, "true AS _known"))
        # A single shuffle co-locates duplicates, including existing rows, and sets the file layout.
        grouped = self._deal(df, columns).groupBy("part", "_task", *columns)
        new_df = grouped.agg(expr("bool_or(_known) AS _known")).filter("NOT _known")
        added = self._write_dealt(new_df.select(*columns, "part"))
        self._commit(self._with(added), batch_df.schema, position)

    def upsert(
        self, batch_df: DataFrame, merge: MergeSpec, position: Any = None
    ) -> None:
        """Upsert a batch with one row per key. Keys must be non-null and determine the partition.

        New keys are inserted. Existing keys are combined by ``merge``, which is saved in the manifest.
        """
        self._commit(
            self._with(self._write(batch_df)), batch_df.schema, position, merge
        )

    def merge_in(
        self,
        batch_df: DataFrame,
        merge: MergeSpec,
        position: Any = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Like :meth:`upsert`, but allow duplicate keys. One shuffle merges and partitions the batch.

        Rows with equal ``cluster_by`` values (SQL expressions over the keys) go to the same file.
        """
        repartitioned_df = self._deal(batch_df, cluster_by or merge.keys)
        merged_df = MergeSpec(["part", "_task", *merge.keys], merge.aggregates)(
            repartitioned_df
        )
        schema = merge(batch_df).schema
        output_df = merged_df.selectExpr("part AS _part", *merge.columns)
        added = self._write_dealt(
            output_df.selectExpr(*map(quote_identifier, schema.names), "_part AS part")
        )
        self._commit(self._with(added), schema, position, merge)

    def replace(self, batch_df: DataFrame) -> None:
        """Overwrite only the partitions present in the batch."""
        self._commit(
            self._manifest["partitions"] | self._write(batch_df), batch_df.schema, None
        )

    def _with(self, added: Partitions) -> Partitions:
        existing = self._manifest["partitions"]
        return existing | {name: existing.get(name, []) + added[name] for name in added}

    def _deal(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``part`` and ``_task``, and repartition so that each task covers few table partitions.

        Each partition gets a contiguous range sized by its row count, and a row's key hash gives its
        offset in that range. Grouping by columns that include ``_task`` then needs no further shuffle.
        """
        df = batch_df.withColumn("part", self._partition)
        row_counts = dict(sorted(df.groupBy("part").count().collect())) or {0: 1}
        offsets = [0, *accumulate(row_counts.values())]
        n_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            min(math.ceil(offsets[-1] / ROWS_PER_WRITER), MAX_UNSORTED_TARGETS),
            math.ceil(offsets[-1] / MAX_ROWS_PER_WRITER),
        )

        def build_lookup(values: Iterable[int]) -> str:
            return f"map({', '.join(f'{part}L, {n}L' for part, n in zip(row_counts, values))})[part]"

        row_offset = f"{build_lookup(offsets)} + pmod(xxhash64({', '.join(keys)}), {build_lookup(row_counts.values())})"
        task_id = expr(f"int(({row_offset}) * {n_tasks} DIV {offsets[-1]})")
        return df.withColumn("_task", task_id).repartitionById(n_tasks, "_task")

    def _write(self, batch_df: DataFrame) -> Partitions:
        """Write a batch to one new directory per partition."""
        # Rebalance so that each task does not write a small file to every partition. This also
        # splits partitions that are too large for one task.
        df = batch_df.withColumn("part", self._partition).hint("rebalance", "part")
        return self._write_dealt(df)

    def _write_dealt(self, rows: DataFrame) -> Partitions:
        batch_dir = f"data/{uuid.uuid4().hex}"
        path = files.join(self._root, batch_dir)
        rows = rows.withColumn("_version", lit(self._version + 1))
        rows.write.parquet(path, partitionBy="part")
        return {
            name: [f"{batch_dir}/{name}"]
            for name in files.list_names(self._spark, path)
        }

    def _merged(self, partitions: Partitions, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).add("_version", "integer")

        def scan(dirs: Iterable[str]) -> DataFrame:
            if paths := sorted(files.join(self._root, directory) for directory in dirs):
                return self._spark.read.schema(schema).parquet(*paths)
            return self._spark.createDataFrame([], schema).limit(0)

        changed_partitions = [dirs for dirs in partitions.values() if len(dirs) > 1]
        if not changed_partitions or not manifest.get("merge"):
            return scan(chain.from_iterable(partitions.values())).drop("_version")
        merge = MergeSpec(**manifest["merge"])
        keys = list(manifest["merge"]["keys"])
        unchanged_df = scan(dirs[0] for dirs in partitions.values() if len(dirs) == 1)
        base_df = scan(dirs[0] for dirs in changed_partitions)
        delta_df = scan(
            directory for dirs in changed_partitions for directory in dirs[1:]
        )
        df = _mark_bloom_filter_matches(
            base_df.unionByName(delta_df),
            _find_duplicate_keys(base_df, delta_df, keys),
            keys,
        )
        passthrough_df = unchanged_df.unionByName(
            df.filter("NOT _marked").drop("_marked")
        ).drop("_version")
        return passthrough_df.unionByName(merge(df.filter("_marked").drop("_marked")))

    def _to_compact(self, dirs: list[str]) -> list[str]:
        """Select the newest directories, stopping at one over twice the total size of all newer ones."""
        sizes = [
            files.get_total_bytes(self._spark, files.join(self._root, name))
            for name in dirs
        ]
        start = len(dirs) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return dirs[start:]

    def _commit(
        self,
        partitions: Partitions,
        schema: StructType,
        position: Any,
        merge: MergeSpec | None = None,
    ) -> None:
        manifest = {
            "position": position,
            "schema": schema.jsonValue(),
            "merge": merge and asdict(merge),
            "partitions": partitions,
        }
        fragmented = [
            name for name in partitions if len(partitions[name]) > FOLDERS_PER_PARTITION
        ]
        if to_compact := {
            name: self._to_compact(partitions[name]) for name in fragmented
        }:
            for name, compacted in self._write(
                self._merged(to_compact, manifest)
            ).items():
                partitions[name] = (
                    partitions[name][: -len(to_compact[name])] + compacted
                )
        manifest_dir = files.join(self._root, "manifests")
        files.publish_version(self._spark, manifest_dir, self._version + 1, manifest)
        self._version, self._manifest = self._version + 1, manifest


def _find_duplicate_keys(
    base_df: DataFrame, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return delta keys shared with any other row. Only delta and prefiltered base keys are shuffled."""
    columns = list(map(quote_identifier, keys))
    candidates_df = (
        _mark_bloom_filter_matches(base_df, delta_df, keys)
        .filter("_marked")
        .select(columns)
    )
    counts_df = (
        candidates_df.union(delta_df.select(columns))
        .groupBy(columns)
        .agg(expr("count(*) AS _copies"))
    )
    return counts_df.filter("_copies > 1").select(columns)


def _mark_bloom_filter_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``_marked`` flag for rows whose key is in ``lookup_df``. False positives are possible.

    ``rows`` is not shuffled: the Bloom filter can be broadcast regardless of the number of keys.
    """
    key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    bit_address = [
        f"pmod(shiftright({key_hash}, 32), {KEY_BLOCKS}) AS _block",
        f"int(pmod(shiftright({key_hash}, 6), {WORDS_PER_BLOCK})) AS _word",
        f"shiftleft(1L, int({key_hash} & 63)) AS _bit",
    ]
    words = array(
        (f"bit_or(IF(_word = {i}, _bit, 0L))" for i in range(WORDS_PER_BLOCK)), "BIGINT"
    )
    blocks_df = (
        lookup_df.selectExpr(*bit_address)
        .groupBy("_block")
        .agg(expr(f"{words} AS _words"))
    )
    return (
        rows.selectExpr("*", *bit_address)
        .join(broadcast(blocks_df), "_block", "left")
        .selectExpr(
            *map(quote_identifier, rows.columns),
            "coalesce(_words[_word] & _bit, 0L) != 0 AS _marked",
        )
    )
