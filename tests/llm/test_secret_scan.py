"""Secret scanning tests. All credentials and all corrupt or oversized streams are synthetic."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import decoding
from furrow.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_prose

FAKE_AWS_KEY = "AKIA" + "MADEUP00" * 2
PASSWORD_ASSIGNMENT = 'password = "not-a-real-one'

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "html": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def find_plaintext_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(f"(?ai){assignment_pattern}", text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "Token",
    "API_key",
    "ſecret",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    "=",
    ":",
    " ",
    '"',
    "😀",
]
TEXT_FRAGMENTS += [
    "%",
    "%25",
    "\\u0025",
    "&amp;",
    "\n",
    "x^",
    "BZh9",
    "\u200b",
    "Ã©",
    "\\ud800",
    "eJw",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text())
def test_plaintext_spans_match_reference_and_all_spans_are_in_bounds(text):
    secrets = scan_text(text)
    assert [
        secret[:3] for secret in secrets if not secret.encodings
    ] == find_plaintext_matches(text)
    assert all(0 <= secret.start < secret.end <= len(text) for secret in secrets)


@pytest.mark.parametrize(
    "encodings",
    [
        "url",
        "unicode",
        "html",
        "base64",
        "url url",
        "base64 base64 base64",
        "unicode url base64",
    ]
    + [
        "base64 gzip",
        "base64 zlib",
        "base64 bzip2",
        "base64 xz",
        "base64 zstd",
        "url gzip",
    ]
    + ["url base64 gzip base64 zlib html"],
)
def test_decodes_nested_encodings(encodings):
    payload = f"{'some words ' * 20}{FAKE_AWS_KEY} and more".encode()
    for encoding in reversed(encodings.split()):
        payload = ENCODERS[encoding](payload)
    [secret] = scan_text(f"😀 see {payload.decode()} there")
    assert (secret.kind, secret.encodings) == ("access", encodings.split())
    assert 6 <= secret.start < secret.end <= 6 + len(payload)


@pytest.mark.parametrize(
    ("before", "hidden", "after"),
    [
        ("é\n?a=%20&", quote(PASSWORD_ASSIGNMENT), "%22&b=1"),
        ("x ", "ｔｏｋｅｎ=ab\u200bcdef", " y"),
        ("/path/IyMj", base64.b64encode(f"{FAKE_AWS_KEY}0".encode()).decode(), "IyMj"),
        (
            "",
            base64.encodebytes(f"{'.' * 50}{FAKE_AWS_KEY}..".encode()).decode().strip(),
            " end",
        ),
    ],
)
def test_decoded_spans_map_to_source_offsets(before, hidden, after):
    [secret] = scan_text(before + hidden + after)
    assert (secret.start, secret.end) == (len(before), len(before + hidden))


def test_decoding_has_no_depth_limit_and_terminates_on_cycles(monkeypatch):
    [secret] = scan_text("token%" + "25" * 1500 + "3Dqwerty")[:1]
    assert secret.kind == "assign" and len(secret.encodings) == 1501
    monkeypatch.setattr(
        decoding, "_ESCAPES", [("swap", re.compile("[aA]"), str.swapcase)]
    )
    assert [layer.content for layer in decoding.decode_layers("banana")] == ["bAnAnA"]


@pytest.mark.parametrize("encoding", ["gzip", "bzip2", "zstd"])
def test_decompression_bomb_is_flagged_opaque_and_scan_continues(monkeypatch, encoding):
    monkeypatch.setattr(decoding, "DECODED_CHARACTERS", 1000)
    bomb = base64.b64encode(ENCODERS[encoding](bytes(3_000_000))).decode().rstrip("=")
    secrets = scan_text(f"{bomb} {base64.b64encode(FAKE_AWS_KEY.encode()).decode()}")
    assert [secret.kind for secret in secrets] == ["opaque", "access"]
    assert secrets[0][1:3] == (0, len(bomb))


def test_scans_decodable_prefix_of_truncated_stream():
    stream = gzip.compress(f"{FAKE_AWS_KEY} {generate_prose(1, 500)}".encode())[:-200]
    assert [secret.kind for secret in scan_text(base64.b64encode(stream).decode())] == [
        "access"
    ]


def test_redacts_only_secrets_and_preserves_columns(spark):
    long_text = generate_prose(2, 100_000)
    rows = [
        (1, f"a token={'ab12' * 8} b {quote(PASSWORD_ASSIGNMENT)} c"),
        (2, f"{long_text} {FAKE_AWS_KEY}"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, ["secrets", "kind"])
    actual = find_secrets(docs).selectExpr("doc_id", "secrets.kind").collect()
    expected = [
        (1, ["assign", "hex", "assign"]),
        (2, ["access"]),
        *((i, []) for i, _ in EDGE_CASE_ROWS),
    ]
    assert sort_rows(actual) == sort_rows(expected)

    expected = [
        (1, "a [REDACTED] b [REDACTED] c"),
        (2, f"{long_text} [REDACTED]"),
        *EDGE_CASE_ROWS,
    ]
    redacted = sort_rows(redact_secrets(docs).collect())
    assert redacted == sort_rows((*row, "extra", "extra") for row in expected)
    assert find_secrets(documents(spark, [])).collect() == []
