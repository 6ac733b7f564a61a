"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
ID to its bundle, frame and offset within that frame. Tasks read and write the bundles directly, on
any file system that PyArrow supports: local or mounted, HDFS, S3 or GCS.

Each task attempt writes to new file names, and Spark commits the index rows of only one attempt.
Reads go through the index, so partial files left by a lost executor are never visible.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, md5, sha2, struct, to_json

from furrow.llm import frames
from furrow.llm.frames import Batches, Columns
from furrow.llm.seekable_zstd import FrameReader, FrameWriter
from furrow.operators.joins import join_lookup
from furrow.operators.parallelism import repartition_for_compute
from furrow.sources import files
from furrow.sources.scratch import materialize

FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**30

# Standard WARC profile URI for a revisit record with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_INDEX = "record_id STRING, page_id BIGINT, bundle STRING, frame INT, offset BIGINT"
_RECORD = """record_id STRING, record_type STRING, page_id BIGINT, url STRING, date STRING,
    payload_bytes BIGINT, payload_digest STRING, refers_to_record STRING, refers_to BIGINT,
    payload BINARY"""


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response record, and the others as revisit records that reference it and store no
    payload.

    Null ``html`` becomes an empty payload. A null URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Null IDs rank lowest. Rows tied for the largest ID are all
    responses, and duplicate rows are each written with the same record ID. Other columns are
    ignored. Empty input produces an empty index. ``path`` must not already contain an archive.
    """
    root = files.qualify_path(pages.sparkSession, path)
    df = pages.selectExpr(
        "bigint(page_id)", "url", "binary(coalesce(html, '')) AS payload"
    )
    df = df.withColumn("content", sha2("payload", 256))
    df = df.withColumn("id", md5(to_json(struct("page_id", "url", "content"))))
    duplicates = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(count("*").alias("n"), F.max(struct("page_id", "id")).alias("response"))
    )
    duplicates = materialize(duplicates.filter("n > 1").drop("n"))

    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = join_lookup(
        df, duplicates, ["content"], "left", fact_bytes=length("payload")
    )
    write_partition = partial(_write_bundles, root=root, date=timestamp)
    index = frames.map_batches(records.drop("content"), write_partition, _INDEX)
    return frames.write_and_reload(index, files.join(root, "index"))


def read_archive(
    spark: SparkSession, path: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read the records from an archive's bundles. Revisit records have a null ``payload``.

    If ``wanted`` provides ``record_id`` or ``page_id`` values, only the matching frames are read.
    A payload that does not match its digest raises an error.
    """
    root = files.qualify_path(spark, path)
    index = spark.read.schema(_INDEX).parquet(files.join(root, "index"))
    if wanted is not None:
        index = index.join(wanted, wanted.columns, "semi")
    locations = repartition_for_compute(
        index.select("bundle", "frame", "offset"), ["bundle", "frame"], index.count()
    )
    locations = locations.sortWithinPartitions("bundle", "frame", "offset")
    return frames.map_batches(locations, partial(_read_records, root=root), _RECORD)


def _resolve_bundle_folder(root: str) -> tuple[FileSystem, str]:
    uri = quote(files.join(root, "bundles"), safe="/:@").replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(uri)


def _write_bundles(batches: Batches, root: str, date: str) -> Iterator[Columns]:
    blocks = frames.split_batches(batches, "payload")
    for first_block in blocks:
        (fs, folder), filename = (
            _resolve_bundle_folder(root),
            f"{uuid.uuid4().hex}.warc.zst",
        )
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{filename}", compression=None) as sink:
            writer = FrameWriter(sink, FRAME_BYTES)
            for block in chain([first_block], blocks):
                pages = block.to_pylist()
                locations = [
                    writer.add(_serialize_record(page, date)) for page in pages
                ]
                record_ids = [_format_urn(page["id"]) for page in pages]
                yield [
                    record_ids,
                    block["page_id"],
                    [filename] * len(block),
                    *zip(*locations),
                ]
                if sink.tell() >= BUNDLE_BYTES:
                    break
            writer.finish()


def _read_records(batches: Batches, root: str) -> Iterator[Columns]:
    locations = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    for bundle, bundle_locations in groupby(locations, itemgetter(0)):
        fs, folder = _resolve_bundle_folder(root)
        with fs.open_input_file(f"{folder}/{bundle}") as source:
            reader = FrameReader(source)
            for frame_idx, frame_locations in groupby(bundle_locations, itemgetter(1)):
                content = reader.frame(frame_idx)
                yield list(
                    zip(
                        *(
                            _parse_record(content, offset)
                            for _, _, offset in frame_locations
                        )
                    )
                )


def _format_urn(digest: str) -> str:
    return f"<{uuid.UUID(digest, version=3).urn}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    response = page["response"]
    is_revisit = response is not None and response["page_id"] != page["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_urn(response["id"])
        fields["Refers-To-Page-ID"] = response["page_id"]
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    lines = content[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_record(content: bytes, offset: int) -> tuple:
    fields, block_start = _parse_header(content, offset)
    http_headers, payload_start = _parse_header(content, block_start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = content[payload_start : block_start + int(fields["Content-Length"])]
        if _payload_digest(payload) != digest:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        fields["WARC-Date"],
        int(http_headers["Content-Length"]),
        digest,
        fields.get("WARC-Refers-To"),
        refers_to and int(refers_to),
        payload,
    )
