"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Stage outputs
are checkpointed to Parquet, so losing an executor recomputes at most part of one stage, and an
interrupted run can resume from the last completed stage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from furrow.llm import decontamination, frames, packing, queries, secret_scan, simhash
from furrow.sources import files
from furrow.sources.outputs import Outputs
from furrow.sources.tables import compute_input_fingerprint

INPUTS = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return queries.fit_quality_classifier(spark, sf_dir).keep(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each near-duplicate cluster.

    Identical rows fall into one cluster, as do all documents with no words.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark. Empty documents are kept."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    Null or empty text produces a single chunk containing only the end-of-text token.
    """
    return packing.pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes a new table, named after the stage, under ``out_dir`` or the cluster's shared
    directory. Rerunning with the same ``out_dir`` skips completed stages, and raises an error if
    any ``INPUTS`` file or the stage list has changed.
    """
    outputs = Outputs(spark, out_dir)
    docs = queries.read(spark, sf_dir, "documents")
    if out_dir:
        outputs.claim(
            inputs=compute_input_fingerprint(spark, sf_dir, INPUTS),
            stages=list(dict(STAGES)),
        )
    for name, stage in STAGES:
        docs = _load_or_build_stage(
            spark, outputs.path(name), partial(stage, spark, docs, sf_dir)
        )
    return docs


def _load_or_build_stage(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's completed output, or build and write it if none exists.

    Partial output is neither read nor deleted. Each retry writes to a numbered sibling directory.
    """
    attempt_path, attempt = path, 1
    while files.exists(spark, attempt_path):
        if files.exists(spark, files.join(attempt_path, "_SUCCESS")):
            return spark.read.parquet(attempt_path)
        attempt += 1
        attempt_path = f"{path}-{attempt}"
    return frames.write_and_reload(build(), attempt_path)
