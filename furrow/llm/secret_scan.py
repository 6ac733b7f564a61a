"""Credential detection in plain text and in URL, Unicode, base64 and compressed encoding layers.

Each document is scanned within its input partition, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm import frames
from furrow.llm.decoding import decode_layers

# Maps each kind of secret to its regex and the minimum length of the last capture group.
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Kind for encoded spans whose decoded content is too large to scan. They are redacted like secrets.
OPAQUE = "opaque"
KINDS = (*RULES, OPAQUE)

_SECRETS_SCHEMA = "secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT, encodings: ARRAY<STRING>>>"


class Secret(NamedTuple):
    """A secret's span in code points (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column of :class:`Secret` spans, ordered by start, kind and end.

    Plaintext matches have no encodings; they are leftmost and non-overlapping within a kind. Null
    and empty texts have no secrets. Rows are scanned independently, so duplicate rows and null ids
    do not affect the result.
    """
    return frames.annotate(
        docs, lambda texts: [list(map(scan_text, texts.to_pylist()))], _SECRETS_SCHEMA
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    A null text stays null.
    """

    def redact(text: str | None) -> str | None:
        parts, offset = [], 0
        for secret in scan_text(text):
            if secret.start >= offset:
                parts += [text[offset : secret.start], placeholder]
            offset = max(offset, secret.end)
        return text and "".join(parts) + text[offset:]

    def redact_block(block: pa.RecordBatch) -> frames.Columns:
        texts = list(map(redact, block["text"].to_pylist()))
        return [texts if name == "text" else block[name] for name in block.column_names]

    return frames.map_blocks(docs, redact_block, docs.schema)


def scan_text(text: str | None) -> list[Secret]:
    """Return the secrets found in a single text.

    A span matched through several decoding paths is reported with the shallowest one. An encoded
    span contained in another span of the same kind is dropped.
    """
    encodings_by_span = {match: [] for match in _find_rule_matches(text or "")}
    for layer in decode_layers(text or ""):
        matches = (
            [(OPAQUE, 0, 0)]
            if layer.content is None
            else _find_rule_matches(layer.content)
        )
        for kind, start, end in matches:
            encodings_by_span.setdefault(
                (kind, *layer.source_span(start, end)), layer.encodings()
            )

    secrets, max_end = [], dict.fromkeys(KINDS, 0)
    for kind, start, end in sorted(
        encodings_by_span, key=lambda span: (span[1], -span[2])
    ):
        encodings = encodings_by_span[kind, start, end]
        if not encodings or end > max_end[kind]:
            secrets.append(Secret(kind, start, end, encodings))
        max_end[kind] = max(max_end[kind], end)
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _find_rule_matches(content: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in RULES.items():
        for match in pattern.finditer(content):
            if len(match[pattern.groups]) >= min_length:
                yield kind, *match.span()
