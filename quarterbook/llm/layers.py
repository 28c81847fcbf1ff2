"""Decode one layer of encoding at a time, mapping decoded characters back to source offsets.

Decoded bytes are stored as Latin-1 text, one character per byte, so all layers scan the same way.
"""

from __future__ import annotations

import binascii
import bz2
import gzip
import io
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import zstandard

Span = tuple[int, int]

# Invisible characters (soft hyphen, zero-width space and joiners, byte-order mark), and
# full-width forms, which are at a fixed code point offset from their ASCII equivalents.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_FULL_WIDTH = "\uff01-\uff5e"
_FULL_WIDTH_SHIFT = 0xFEE0

# The same characters as UTF-8 sequences, for matching in layers of decoded bytes.
_OBFUSCATION_BYTES = "|".join(
    [
        *(char.encode().decode("latin-1") for char in _INVISIBLE),
        "\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]",
    ]
)

# Single-character escape sequences in string literals, as in JSON.
_SHORT_ESCAPES = {
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    **{f"\\{char}": char for char in "\"'/\\"},
}

_HEX = "[0-9A-Fa-f]"
_ESCAPES = {
    "url": re.compile(rf"%{_HEX}{{2}}"),
    "unicode": re.compile(
        rf"\\x{_HEX}{{2}}|[\\%]u{_HEX}{{4}}|\\U{_HEX}{{8}}|&#[xX]{_HEX}{{1,6}};|&#[0-9]{{1,7}};"
        rf"|[{_INVISIBLE}{_FULL_WIDTH}]|{_OBFUSCATION_BYTES}|"
        + "|".join(map(re.escape, _SHORT_ESCAPES))
    ),
}

# Forms encode spaces as "+". Match only next to ":" or "="; elsewhere it may be part of a secret.
_FORM_ENCODED_SPACES = re.compile(r"(?<!\+)\+*+[:=]\+*")

# Runs long enough to contain the shortest secret (12 characters): as plain or escaped text,
# and as UTF-16 in either byte order.
_PRINTABLE_RUN = re.compile(
    rf"(?:[ -~{_INVISIBLE}{_FULL_WIDTH}]|{_OBFUSCATION_BYTES}){{12,}}+"
)
_UTF16 = re.compile(r"[\t-~]\x00(?:[\t-~]\x00){10,}+[\t-~]?")

# Standard or URL-safe base64 long enough for the shortest secret, optionally line-wrapped.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(rf"{_BASE64_CHAR}{{16,}}={{0,2}}")
_BASE64_LINE_WRAP = re.compile(rf"(?<={_BASE64_CHAR}{{60}})\r?\n(?={_BASE64_CHAR})")
_URLSAFE_TO_STANDARD = str.maketrans("-_", "+/", "=")

# Uppercase or digits inside a run distinguish base64 from long words; encoded secrets all have them.
_UPPERCASE_OR_DIGIT = re.compile("[A-Z0-9]")
ENCODING_PREFILTER = "|".join(
    [
        *(pattern.pattern for pattern in _ESCAPES.values()),
        f"{_BASE64_CHAR}{{8}}[A-Z0-9]|{_BASE64_CHAR}[A-Z0-9]{_BASE64_CHAR}{{7}}|{_BASE64_CHAR}{{60}}",
    ]
)

# Magic bytes of each compression format.
_MAGIC_BYTES = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<zstd>\x28\xb5\x2f\xfd)"
    r"|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
)


@dataclass(frozen=True, eq=False)
class Layer:
    """The original text, or text decoded from part of ``parent`` using ``encoding``."""

    text: str
    encoding: str | None = None
    parent: Layer | None = None
    parent_span: Callable[[int, int], Span] | None = None

    def source_span(self, start: int, end: int) -> Span:
        """Map a span in this layer to the span that encodes it in the original text."""
        for layer in self._outwards():
            start, end = layer.parent_span(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings decoded to reach this layer, outermost first."""
        return [layer.encoding for layer in self._outwards()][::-1]

    def _outwards(self) -> Iterator[Layer]:
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent


def inner_layers(layer: Layer, get_budget: Callable[[], int]) -> Iterator[Layer]:
    """Yield all layers from one decoding step. Decompression stops once it exceeds the budget."""
    for encoding, pattern in _ESCAPES.items():
        yield from _decode_escaped_runs(layer, encoding, pattern)
    if "url" in layer.encodings():
        form_decoded = _FORM_ENCODED_SPACES.sub(
            lambda match: match[0].replace("+", " "), layer.text
        )
        if form_decoded != layer.text:
            yield Layer(form_decoded, "form", layer, lambda *span: span)
    if re.search(rf"{_BASE64_CHAR}{{60}}\r?\n", layer.text):
        yield from _decode_base64_runs(
            _replace_escapes(layer, "line wrap", _BASE64_LINE_WRAP, 0, len(layer.text))
        )
    yield from _decode_base64_runs(layer)
    if layer.parent:
        for run in _UTF16.finditer(layer.text):
            yield Layer(run[0][::2], "utf-16", layer, partial(_utf16_span, *run.span()))
        compressed = io.BytesIO(layer.text.encode("latin-1", "replace"))
        for magic in _MAGIC_BYTES.finditer(layer.text):
            compressed.seek(magic.start())
            if content := _decompress_bounded(
                magic.lastgroup, compressed, get_budget()
            ):
                stream = magic.start(), len(layer.text)
                yield Layer(
                    content, magic.lastgroup, layer, lambda *_, stream=stream: stream
                )


def _decode_escaped_runs(
    layer: Layer, encoding: str, pattern: re.Pattern
) -> Iterator[Layer]:
    """Decode printable runs that contain an escape, ignoring accidental matches in binary data."""
    text, end = layer.text, 0
    while escape := pattern.search(text, end):
        start = text.rfind("\n", 0, escape.start()) + 1
        end = text.find("\n", escape.end())
        end = len(text) if end < 0 else end
        for run in _PRINTABLE_RUN.finditer(text, start, end):
            if pattern.search(text, *run.span()):
                yield _replace_escapes(layer, encoding, pattern, *run.span())


def _replace_escapes(
    layer: Layer, encoding: str, pattern: re.Pattern, start: int, end: int
) -> Layer:
    # From offsets[i] onwards, add shifts[i] to a decoded offset to get the parent offset.
    offsets, shifts = [0], [start]
    parts, escape_ends, cursor = [], {}, start
    for escape in pattern.finditer(layer.text, start, end):
        literal = layer.text[cursor : escape.start()]
        decoded = _decode_escape(escape[0])
        cursor = escape.end()
        parts.append(literal + decoded)
        offsets.append(offsets[-1] + len(parts[-1]))
        shifts.append(cursor - offsets[-1])
        if decoded:
            escape_ends[offsets[-1]] = cursor

    def to_parent_offset(offset: int) -> int:
        return offset + shifts[bisect_right(offsets, offset) - 1]

    def to_parent_span(span_start: int, span_end: int) -> Span:
        return (
            to_parent_offset(span_start),
            escape_ends.get(span_end) or to_parent_offset(span_end - 1) + 1,
        )

    return Layer(
        "".join(parts) + layer.text[cursor:end], encoding, layer, to_parent_span
    )


def _decode_escape(escape: str) -> str:
    if escape in _SHORT_ESCAPES:
        return _SHORT_ESCAPES[escape]
    if len(escape) > 1 and not escape.isascii():
        escape = escape.encode("latin-1").decode()
    if escape in _INVISIBLE or escape.isspace():
        return ""
    if len(escape) == 1:
        return chr(ord(escape) - _FULL_WIDTH_SHIFT)
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    return chr(min(int(escape.strip("%\\&#xXuU;"), 10 if is_decimal else 16), 0xFFFD))


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, as it may be prefixed by a path or word."""
    for run in _BASE64.finditer(layer.text):
        if _UPPERCASE_OR_DIGIT.search(run[0], 1):
            for offset in range(4):
                encoded = run[0][offset:].translate(_URLSAFE_TO_STANDARD)
                trimmed = encoded[: len(encoded) - (len(encoded) % 4 == 1)]
                content = binascii.a2b_base64(trimmed + "==").decode("latin-1")
                to_parent_span = partial(_base64_span, run.start() + offset, run.end())
                yield Layer(content, "base64", layer, to_parent_span)


def _base64_span(run_start: int, run_end: int, start: int, end: int) -> Span:
    return run_start + start // 3 * 4, min(run_start + (end + 2) // 3 * 4, run_end)


def _utf16_span(run_start: int, run_end: int, start: int, end: int) -> Span:
    return run_start + 2 * start, min(run_start + 2 * end, run_end)


def _decompress_bounded(codec: str, compressed: io.BytesIO, budget: int) -> str:
    """Decompress until EOF, an error, or the first chunk that takes the output over ``budget``."""
    content = bytearray()
    with suppress(OSError, EOFError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        for chunk in _iter_decompressed_chunks(codec, compressed):
            content += chunk
            if len(content) > budget:
                break
    return content.decode("latin-1")


def _iter_decompressed_chunks(codec: str, compressed: io.BytesIO) -> Iterator[bytes]:
    if codec == "zlib":
        decompressor = zlib.decompressobj()
        while not decompressor.eof and (data := compressed.read(1024)):
            yield decompressor.decompress(data)
    else:
        openers = {
            "gzip": gzip.open,
            "zstd": zstandard.open,
            "bzip2": bz2.open,
            "xz": lzma.open,
        }
        with openers[codec](compressed) as reader:
            yield from iter(partial(reader.read1, 1 << 16), b"")
