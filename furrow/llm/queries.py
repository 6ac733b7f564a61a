"""Queries that run each text operator with production settings on the tables in a data directory.

Each query returns a report with one row per document, page or piece. The texts, spans and token
ids that the operators return are replaced by digests.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad

from furrow.llm import (
    decontamination,
    language_model,
    packing,
    pii,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    warc,
)
from furrow.llm.frames import held_out, select_texts
from furrow.llm.pii_examples import generate_synthetic_examples
from furrow.llm.quality_classifier import QualityClassifier
from furrow.sources import files
from furrow.sources.scratch import new_scratch_dir

REPEAT_BYTES = 200
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
BENCHMARK_WINDOW = 10
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping all repeated 200-byte substrings."""
    docs = read(spark, data_dir, "documents")
    return substring_dedup.remove_duplicate_substrings(docs, REPEAT_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (3-word shingles) and component (Hamming distance <= 2)."""
    docs = read(spark, data_dir, "documents")
    clustered = simhash.find_near_duplicates(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under models trained on 90% of the documents."""
    return language_model.score_texts(read(spark, data_dir, "documents"), held_out(10))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in benchmark 10-grams, and which items match."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.contamination(docs, benchmark, BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, then read the records back."""
    path = out_dir or new_scratch_dir(spark)
    warc.write_archive(read(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on 80% of the labels."""
    labels = read(spark, data_dir, "labels").filter(~held_out(5))
    return QualityClassifier.fit(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and whether it was held out."""
    docs = select_texts(read(spark, data_dir, "documents"))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = fit_quality_classifier(spark, data_dir).score(docs)
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted.alias("predicted")
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, each with its token ids and their checksum ``ids_crc32``.

    ``tokenizer_dir`` defaults to the local directory in the ``TOKENIZER_DIR`` environment variable.
    """
    base_dir = tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    pieces = packing.tokenize_into_pieces(
        docs, files.join(base_dir, TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed 2,048-token training sequences."""
    pieces = token_pieces(read(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the plaintext matches."""
    scanned = secret_scan.find_secrets(select_texts(read(spark, data_dir, "documents")))
    plaintext_spans = expr("filter(secrets, secret -> size(secret.encodings) = 0)")
    return _build_span_report(
        scanned, col("secrets"), plaintext_spans, secret_scan.RULES
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the rules and isolation forest."""
    docs, labels = (read(spark, data_dir, table) for table in ("documents", "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality_rules.evaluate_quality(docs, labels)
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those flagged ``certain``."""
    scanned = pii.SpanModel.fit(generate_synthetic_examples(spark)).find(
        read(spark, data_dir, "documents")
    )
    certain_spans = expr("filter(personal, span -> span.certain)")
    return _build_span_report(scanned, col("personal"), certain_spans, pii.KINDS)


def _build_span_report(
    df: DataFrame, spans: Column, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    serialize_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return df.select(
        "doc_id", spans.alias("spans"), base_spans.alias("base")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
