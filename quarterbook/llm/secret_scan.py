"""Detect credentials in plaintext and in nested URL, Unicode, base64 and compressed encodings.

Each text is processed as a worklist of layers. A layer is scanned, and any content decoded from it
is queued as a new layer that maps its offsets back to the parent, until no new layers are found.
A vectorized prefilter first skips texts with no candidate secrets or encodings.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterbook.llm.batches import append_kernel_columns, require
from quarterbook.llm.layers import ENCODING_PREFILTER, Layer, inner_layers

# Regex for each kind of secret, in reporting order. The last group captures the secret value.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_VALUE_LENGTH = 6

# Kind reported for an encoded span that exceeds the decode budget and may hold undetected secrets.
OVERSIZED = "oversized"

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_KIND_ORDER = [*PATTERNS, OVERSIZED]
_PREFILTER_PATTERN = "|".join([*PATTERNS.values(), ENCODING_PREFILTER])


class Secret(NamedTuple):
    """A match with its code point offsets in the text and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    value_start: int
    layers: list[str]


def find_secrets(docs: DataFrame, decode_budget: int = 16 << 20) -> DataFrame:
    """Append ``secrets``: (kind, start, end, value_start, layers) structs sorted by start and kind.

    Spans cover the whole match in code points, end exclusive. An assignment's value begins at
    ``value_start``. Plaintext matches have no layers and are always reported. The span of an
    encoded match covers the characters that encode it, or the whole stream if it was compressed.

    To guard against decompression bombs, decoded output per text is limited to ``decode_budget``
    characters plus 16 times the text length. Content over the limit is reported as ``oversized``
    rather than silently skipped.

    Null texts are treated as empty, and long texts are not truncated. Rows are scanned
    independently, regardless of their other columns. Empty input produces empty output.
    """
    require(decode_budget >= 0, "The budget cannot be negative.")
    fields = (
        "kind: string, start: long, end: long, value_start: long, layers: array<string>"
    )
    return append_kernel_columns(
        docs, partial(_scan_batch, decode_budget), f"secrets array<struct<{fields}>>"
    )


def scan_text(text: str, decode_budget: int) -> list[Secret]:
    """Return the secrets in all layers of a text, deduplicated by kind and span."""
    findings: dict[tuple, Secret] = {}
    remaining_budget = decode_budget + 16 * len(text)
    worklist = deque([Layer(text)])
    seen = {(text, (0, len(text)))}
    while worklist:
        layer = worklist.popleft()
        for secret in _scan_layer(layer):
            findings.setdefault(secret[:3], secret)
        for child in inner_layers(layer, lambda: remaining_budget):
            start, end = source_span = child.source_span(0, len(child.text))
            # The same content and source span indicate a cycle or another path to a visited layer.
            if (child.text, source_span) in seen:
                continue
            if len(child.text) > remaining_budget:
                oversized = Secret(OVERSIZED, start, end, start, child.encodings())
                findings.setdefault(oversized[:3], oversized)
                remaining_budget //= 2
            else:
                remaining_budget -= len(child.text)
                seen.add((child.text, source_span))
                worklist.append(child)
    return sorted(
        findings.values(), key=lambda s: (s.start, _KIND_ORDER.index(s.kind), s.end)
    )


def _scan_layer(layer: Layer) -> Iterator[Secret]:
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(layer.text):
            if len(match[1]) >= MIN_VALUE_LENGTH:
                value_start, _ = layer.source_span(*match.span(1))
                start, end = layer.source_span(*match.span())
                yield Secret(kind, start, end, value_start, layer.encodings())


def _scan_batch(decode_budget: int, texts: pa.Array) -> list:
    prefilter_results = zip(
        texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    )
    return [
        [
            scan_text(text.as_py(), decode_budget) if is_candidate else []
            for text, is_candidate in prefilter_results
        ]
    ]
