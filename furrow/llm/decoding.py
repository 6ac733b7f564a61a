"""Decode nested encodings in text and map decoded spans back to source offsets.

Binary layers are stored as Latin-1 strings, with one character (U+0000 to U+00FF) per byte.
"""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import zstandard

# Character budget shared by all layers of a text: DECODED_CHARACTERS + DECODED_RATIO * len(text).
DECODED_CHARACTERS = 2**24
DECODED_RATIO = 16

Span = tuple[int, int]


@dataclass(frozen=True)
class Layer:
    """Decoded content with a mapping from its spans to spans in the parent layer.

    ``content`` is None if it would exceed the size budget, as with a decompression bomb.
    """

    content: str | None
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def source_span(self, start: int, end: int) -> Span:
        """Map a span in this layer to the corresponding span in the original text."""
        layer = self
        while layer.parent:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end

    def encodings(self) -> list[str]:
        """Return the chain of encodings decoded to reach this layer, outermost first."""
        names, layer = [], self
        while layer.parent:
            names.append(layer.encoding)
            layer = layer.parent
        return names[::-1]


def decode_layers(text: str) -> Iterator[Layer]:
    """Yield all decoded layers of a text in breadth-first order.

    Layers are deduplicated by content and source span. This breaks cycles and skips results that
    differ only in decoding order.
    """
    budget = DECODED_CHARACTERS + DECODED_RATIO * len(text)
    full_span = (0, len(text))
    queue = deque([(Layer(text), full_span)])
    seen = {(text, full_span)}
    while queue:
        parent, parent_source_span = queue.popleft()
        for encoding, content, to_parent in _iter_decodings(
            parent.content, lambda: budget
        ):
            span = to_parent(0, len(content))
            source_span = (
                parent_source_span
                if span == (0, len(parent.content))
                else parent.source_span(*span)
            )
            if not content or (content, source_span) in seen:
                continue
            budget -= len(content)
            if budget < 0:
                yield Layer(None, encoding, parent, partial(_map_to_full_span, span))
            else:
                layer = Layer(content, encoding, parent, to_parent)
                seen.add((content, source_span))
                queue.append((layer, source_span))
                yield layer


def _decode_code_point(escape: str) -> str:
    code_point = int(escape[2:].strip("{}"), 16)
    return chr(code_point) if code_point <= 0x10FFFF else escape


def _normalize_character(character: str) -> str:
    is_invisible = unicodedata.category(character) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", character)


# Invisible characters and full-width ASCII variants, as code points and as UTF-8 bytes.
_DISGUISES = r"[\u00AD\u200B-\u200D\u2060\uFEFF\uFF01-\uFF5E]"
_DISGUISE_BYTES = (
    r"\xC2\xAD|\xE2\x80[\x8B-\x8D]|\xE2\x81\xA0|\xEF\xBB\xBF|\xEF[\xBC\xBD][\x80-\xBF]"
)

# Inline escape sequences, as (encoding, pattern, decoder) tuples.
_ESCAPES = (
    ("url", re.compile(r"%[0-9A-Fa-f]{2}"), lambda escape: chr(int(escape[1:], 16))),
    (
        "unicode",
        re.compile(
            r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|u\{[0-9A-Fa-f]{1,6}\})"
        ),
        _decode_code_point,
    ),
    (
        "html",
        re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"),
        html.unescape,
    ),
    ("nfkc", re.compile(_DISGUISES), _normalize_character),
    ("utf-8", re.compile(_DISGUISE_BYTES), lambda run: run.encode("latin-1").decode()),
)

# Standard or URL-safe base64, optionally wrapped into lines of at least 60 characters.
_BASE64 = re.compile(r"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+", re.ASCII)

# Magic bytes and decompressor factory for each compression format.
_COMPRESSED = {
    "gzip": (r"\x1F\x8B\x08", lambda: zlib.decompressobj(31)),
    "zlib": (r"\x78[\x01\x5E\x9C\xDA]", lambda: zlib.decompressobj(15)),
    "bzip2": (r"BZh[1-9]", lambda: bz2.BZ2Decompressor()),
    "xz": (r"\xFD7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=2**27)),
    "zstd": (r"\x28\xB5\x2F\xFD", lambda: zstandard.ZstdDecompressor().decompressobj()),
}
_MAGIC = re.compile("|".join(magic for magic, _ in _COMPRESSED.values()))
_MEANINGFUL = re.compile(rf"(?:[\t\n\r -~]|{_DISGUISE_BYTES}){{12}}|{_MAGIC.pattern}")

# Feed input in small chunks to detect a decompression bomb before it fully expands.
_FEED_BYTES = 32

Decoding = tuple[str, str, Callable[[int, int], Span]]


def _iter_decodings(content: str, get_budget: Callable[[], int]) -> Iterator[Decoding]:
    for encoding, pattern, replace in _ESCAPES:
        yield from _unescape_lines(content, encoding, pattern, replace)
    yield from _decode_base64_runs(content)
    for magic in _MAGIC.finditer(content):
        yield from _decompress_stream(content, magic, max(get_budget(), 0))


def _unescape_lines(
    content: str, encoding: str, pattern: re.Pattern, replace: Callable[[str], str]
) -> Iterator[Decoding]:
    """Yield each line that contains escape sequences, unescaped by one level."""
    line_end = 0
    while first_match := pattern.search(content, line_end):
        pos = content.rfind("\n", 0, first_match.start()) + 1
        line_end = content.find("\n", first_match.end()) + 1 or len(content)
        # Offset map entries are (decoded start, source start, source end or None for literal text).
        parts, offset_map, length = [], [], 0
        for escape in pattern.finditer(content, pos, line_end):
            literal = content[pos : escape.start()]
            decoded = replace(escape[0])
            parts += [literal, decoded]
            offset_map += [(length, pos, None), (length + len(literal), *escape.span())]
            length = length + len(literal) + len(decoded)
            pos = escape.end()
        offset_map.append((length, pos, None))
        yield encoding, "".join(parts) + content[pos:line_end], partial(
            _map_unescaped_span, offset_map
        )


def _decode_base64_runs(content: str) -> Iterator[Decoding]:
    """Decode base64 runs at all four alignments, yielding results with text or compressed data."""
    for match in _BASE64.finditer(content):
        encoded = "".join(match[0].split())
        for offset in range(4):
            aligned = encoded[offset:]
            aligned = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            decoded = base64.urlsafe_b64decode(aligned + "==").decode("latin-1")
            if not _MEANINGFUL.search(decoded):
                continue
            if len(encoded) == len(match[0]):
                yield "base64", decoded, partial(
                    _map_base64_span, match.start() + offset
                )
            else:
                yield "base64", decoded, partial(_map_to_full_span, match.span())


def _decompress_stream(content: str, magic: re.Match, limit: int) -> Iterator[Decoding]:
    """Decompress the stream at ``magic`` until it ends, hits corrupt data or exceeds ``limit``."""
    encoding = next(
        name
        for name, (pattern, _) in _COMPRESSED.items()
        if re.match(pattern, magic[0])
    )
    decompressor = _COMPRESSED[encoding][1]()
    output = bytearray()
    pos = magic.start()
    limit_args = () if encoding == "zstd" else (limit + 1,)
    while pos < len(content) and not decompressor.eof:
        chunk = content[pos : pos + _FEED_BYTES].encode("latin-1", "replace")
        try:
            output += decompressor.decompress(chunk, *limit_args)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            break
        # The end of an oversized stream is unknown, so assume it spans the rest of the layer.
        pos = (
            pos + len(chunk) - len(decompressor.unused_data)
            if len(output) <= limit
            else len(content)
        )
    if output:
        yield encoding, output.decode("latin-1"), partial(
            _map_to_full_span, (magic.start(), pos)
        )


def _map_to_full_span(span: Span, start: int, end: int) -> Span:
    return span


def _map_base64_span(origin: int, start: int, end: int) -> Span:
    return origin + 4 * start // 3, origin + (4 * end + 2) // 3


def _map_unescaped_span(stretches: list[tuple], start: int, end: int) -> Span:
    def map_position(pos: int) -> Span:
        decoded_start, src_start, src_end = stretches[
            bisect_right(stretches, pos, key=lambda s: s[0]) - 1
        ]
        return (
            (src_start, src_end)
            if src_end
            else (src_start + pos - decoded_start, src_start + pos - decoded_start + 1)
        )

    return map_position(start)[0], map_position(max(start, end - 1))[1]
