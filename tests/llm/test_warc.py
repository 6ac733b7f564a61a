import base64
import hashlib
import io
import random
from pathlib import Path

import pytest
import zstandard

from furrow.llm import warc
from furrow.llm.seekable_zstd import FrameReader, FrameWriter
from furrow.llm.warc import read_archive, write_archive
from tests.llm.corpus import sort_rows, generate_prose

# Synthetic test data, including the page that mimics a WARC record and the URL containing CRLF.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (5, "http://a.example/5", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, None, None),
    (3, "http://a.example/é x\r\nWARC-Type: forged", ""),
    (4, "http://a.example/4", "ü\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (6, "http://a.example/6", "twice"),
    (6, "http://a.example/6", "twice"),
    (0, "http://a.example/0", generate_prose(0, 80_000)),
]


def pages(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)
    return df.selectExpr("*", "1 AS payload", "2 AS content")


def test_frames_support_random_access_and_standard_zstd_readers():
    records = [random.Random(i).randbytes(40 * i) for i in range(1, 20)]
    writer = FrameWriter(sink := io.BytesIO(), frame_bytes=500)
    locations = [writer.add(record) for record in records]
    writer.finish()
    reader = FrameReader(sink)
    for record, (frame, offset) in reversed(list(zip(records, locations))):
        assert reader.frame(frame)[offset:].startswith(record)
    stream_reader = zstandard.ZstdDecompressor().stream_reader(
        sink.getvalue(), read_across_frames=True
    )
    assert stream_reader.read() == b"".join(records)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(sink.getvalue()[:-1]))


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    path = str(tmp_path / "an archive")
    write_archive(pages(spark, PAGES), path)
    records = read_archive(spark, path).collect()
    assert sort_rows(
        (r.page_id, r.refers_to) for r in records if r.record_type == "revisit"
    ) == [
        (None, 5),
        (1, 5),
        (2, 3),
    ]
    payload_by_record_id = {
        r.record_id: r.payload for r in records if r.record_type == "response"
    }
    payloads = [
        (r, payload_by_record_id[r.refers_to_record or r.record_id]) for r in records
    ]
    assert sort_rows((r.page_id, payload) for r, payload in payloads) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    for record, payload in payloads:
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
    urls = {r.page_id: r.url for r in records}
    assert urls[2] == "about:blank"
    assert urls[3] == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged"


def test_deduplicates_skewed_payload_but_not_payloads_below_min_size(
    spark, as_if_large, out
):
    rows = [
        (i, "http://a.example", "a common page" if i < 100 else "tiny")
        for i in range(110)
    ]
    write_archive(pages(spark, rows), out, min_revisit_bytes=5)
    actual = sort_rows(
        read_archive(spark, out).select("page_id", "refers_to").collect()
    )
    assert actual == [(i, 99 if i < 99 else None) for i in range(110)]


def test_record_lookup_reads_only_target_frame(spark, monkeypatch, out):
    monkeypatch.setattr(warc, "FRAME_BYTES", 1000)
    rows = [(i, f"http://a.example/{i}", generate_prose(i, 30)) for i in range(40)]
    last_entry = max(
        write_archive(pages(spark, rows), out).collect(),
        key=lambda r: (r.frame, r.offset),
    )
    # Corrupt each bundle's first frame and simulate a partial bundle left by a lost executor.
    for bundle in Path(out, "bundles").iterdir():
        bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    Path(out, "bundles", "unfinished.warc.zst").write_bytes(b"cut off")

    record_ids_df = spark.createDataFrame([(last_entry.record_id,)], "record_id STRING")
    [record] = read_archive(spark, out, record_ids_df).collect()
    assert record.payload.decode() == rows[last_entry.page_id][2]
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, out).collect()


def test_empty_input(spark, out):
    assert write_archive(pages(spark, []), out).collect() == []
    assert read_archive(spark, out).collect() == []
