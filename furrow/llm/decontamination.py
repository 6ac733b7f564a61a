"""Detect benchmark contamination in training text using a positional inverted index.

The index is partitioned by document: each *segment* holds the postings for a few megabytes of text.
Building it therefore needs no shuffle, and postings for frequent terms are spread across all
segments. A search reads the postings for the benchmark's terms and intersects them per segment.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.llm import arrays, frames, words
from furrow.llm.frames import ROW_KEY, Batches, Columns
from furrow.llm.phrases import Phrases, Postings
from furrow.operators.joins import join_lookup
from furrow.operators.parallelism import n_cores
from furrow.sources.scratch import materialize, temporary_scratch_dir

SEGMENT_BYTES = 8 * 2**20

# Approximate size of each broadcast block of the benchmark. Blocks are searched sequentially.
BENCHMARK_BLOCK_BYTES = 2 * 2**20

_INDEX = """segment BIGINT, term BINARY, positions ARRAY<INT>,
    documents ARRAY<STRUCT<doc_id: BIGINT, row_id: BIGINT, row_variant: INT, n_words: BIGINT>>"""
_MATCH = (
    "segment BIGINT, document INT, doc_id BIGINT, start INT, end INT, exact BOOLEAN"
)
_PLACE = ["segment", "document"]


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return an inverted index with the ``positions`` of each ``term`` per ``segment``.

    An empty sentinel term marks the end of each document. Its row also stores the segment's
    ``documents`` list.
    """
    texts_df = frames.select_texts(docs, *frames.row_key(docs))
    return frames.write_and_reload(
        frames.map_batches(texts_df, _build_segments, _INDEX), path
    )


def search_index(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find indexed passages that match a benchmark n-gram of ``window`` words.

    Each row has the ``doc_id``, ``item_id``, and ``start`` and ``end`` (exclusive) word offsets.
    Overlapping matches for the same item are merged. A match is either ``exact`` or has up to
    ``slop`` intervening words. Items shorter than ``window`` are matched as a single phrase, and
    items with no words are ignored.
    """
    items_df = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    n_bytes = items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / BENCHMARK_BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    n_partitions = max(
        n_cores(index.sparkSession), index.where("documents IS NOT NULL").count() // 4
    )
    match_dfs = [
        materialize(
            _search_block(
                index, items_df.where(block_id == block), window, slop, n_partitions
            )
        )
        for block in range(n_blocks)
    ]
    return reduce(DataFrame.unionByName, match_dfs)


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted matching ``item_ids`` per input row.

    ``n_hit`` counts the words covered by any :func:`search_index` match. Null text has no words.
    Duplicate rows and rows with null or duplicate IDs are reported separately. Items with a null
    ID count toward ``n_hit`` but are omitted from ``item_ids``. Other columns are ignored.
    """
    index = build_index(docs)
    covered_words_sql = """aggregate(
        array_sort(collect_set(struct(start, end))), named_struct('n', 0L, 'reach', 0),
        (sum, span) -> named_struct(
            'n', sum.n + greatest(0, span.end - greatest(span.start, sum.reach)),
            'reach', greatest(sum.reach, span.end))).n"""
    hits_df = search_index(index, benchmark, window, slop).groupBy(_PLACE)
    hits_df = hits_df.agg(
        expr(covered_words_sql).alias("n_hit"), collect_set("item_id").alias("item_ids")
    )
    return (
        _get_indexed_documents(index)
        .join(hits_df, _PLACE, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(array_sort(item_ids), array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows with any benchmark match (see :func:`contamination`), preserving all columns."""
    with temporary_scratch_dir(docs.sparkSession) as path:
        index = build_index(docs, path)
        hits_df = search_index(index, benchmark, window, slop).select(_PLACE).distinct()
        keys_df = materialize(
            _get_indexed_documents(index)
            .join(hits_df, _PLACE)
            .select(ROW_KEY)
            .distinct()
        )
    rows_df = docs.select(*frames.row_key(docs), struct("*").alias("row"))
    clean_df = join_lookup(
        rows_df, keys_df, ROW_KEY, "anti", fact_bytes=octet_length("row.text")
    )
    return clean_df.select("row.*")


def _get_indexed_documents(index: DataFrame) -> DataFrame:
    exploded_df = index.select(
        "segment", posexplode("documents").alias("document", "entry")
    )
    return exploded_df.select(*_PLACE, "entry.*")


def _build_segments(batches: Batches) -> Iterator[Columns]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        frames.split_batches(batches, "text", SEGMENT_BYTES), first_segment_id
    ):
        tokens = words.split_words(batch["text"], words.ALPHANUMERIC)
        term_ids, terms = words.dictionary_encode_with_ends(tokens)
        postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
        metadata = batch.drop_columns("text").append_column(
            "n_words", pa.array(tokens.counts)
        )
        documents = arrays.to_list_array(metadata.to_struct_array(), [len(batch)])
        yield [
            np.full(len(terms), segment_id),
            terms,
            arrays.to_list_array(postings.astype(np.int32), np.bincount(term_ids)),
            pa.concat_arrays([pa.nulls(len(terms) - 1, documents.type), documents]),
        ]


def _search_block(
    index: DataFrame, items_df: DataFrame, window: int, slop: int, n_partitions: int
) -> DataFrame:
    spark = index.sparkSession
    items_table = items_df.toArrow()
    phrases = Phrases.of(items_table["text"].combine_chunks(), window)
    terms = pa.chunked_array([phrases.terms, [words.END]])
    terms = spark.createDataFrame(pa.table({"term": terms}))
    broadcast_block = frames.broadcast(spark, (phrases, items_table["item_id"]))
    schema = StructType.fromDDL(_MATCH).add(
        "item_id", items_df.schema["item_id"].dataType
    )
    arrow_schema = to_arrow_schema(schema)

    def search_segment(segment: pa.Table) -> pa.Table:
        return pa.table(
            _find_passages(segment, *broadcast_block.value, slop), schema=arrow_schema
        )

    postings_df = index.join(broadcast(terms), "term", "semi")
    return (
        postings_df.repartition(n_partitions, "segment")
        .groupBy("segment")
        .applyInArrow(search_segment, schema)
    )


def _find_passages(
    segment: pa.Table, phrases: Phrases, item_ids: pa.ChunkedArray, slop: int
) -> Columns:
    postings = Postings(
        segment["term"].combine_chunks(), segment["positions"].combine_chunks()
    )
    sentinel_idx = postings.terms.index(words.END).as_py()
    doc_ends = segment["positions"][sentinel_idx].values.to_numpy()

    # Merge passages by a composite key: 2 * item index, plus 1 for an exact match.
    passages = np.empty((3, 0), np.int64)
    for phrase_idx, start, end in postings.matches(phrases, slop):
        merge_key = 2 * phrases.texts[phrase_idx] + (
            end - start == phrases.lengths[phrase_idx]
        )
        within_doc = end <= doc_ends[np.searchsorted(doc_ends, start)]
        matches = np.array([merge_key, start, end])[:, within_doc]
        passages = np.array(arrays.merge_intervals(*np.hstack([passages, matches])))

    merge_key, start, end = passages
    doc_idx = np.searchsorted(doc_ends, start)
    doc_start = np.append(0, doc_ends + 1)[doc_idx]
    return [
        np.full(len(merge_key), segment["segment"][0].as_py()),
        doc_idx,
        segment["documents"][sentinel_idx].values.field("doc_id").take(doc_idx),
        start - doc_start,
        end - doc_start,
        merge_key % 2 == 1,
        item_ids.take(merge_key // 2),
    ]
