"""Test secret detection in plaintext and nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import json
import lzma
import zlib
from itertools import product
from random import Random
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm import secret_scan
from quarterbook.llm.layers import Layer, inner_layers
from quarterbook.llm.secret_scan import find_secrets
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import documents

SECRET = "password = hunter2-made-up"
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "to\u212aen",
    *'=: "é',
    "abc",
    "AKIA",
    "A1" * 4,
    "0f" * 6,
]


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "invisible": "\u200b".join,
    "soft-hyphens": "\u00ad".join,
    "full-width": lambda text: text.translate(
        {code_point: code_point + 0xFEE0 for code_point in range(33, 127)}
    ),
    "form": quote_plus,
    "json": json.dumps,
    "base64": make_compressed_encoder(bytes),
    "base64 gzip": make_compressed_encoder(lambda data: gzip.compress(data, mtime=0)),
    "base64 zlib": make_compressed_encoder(zlib.compress),
    "base64 zstd": make_compressed_encoder(zstandard.compress),
    "base64 bzip2": make_compressed_encoder(bz2.compress),
    "base64 xz": make_compressed_encoder(lzma.compress),
}


def scan(text, budget=1 << 20):
    return secret_scan.scan_text(text, budget)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_plaintext_findings_match_brute_force(text):
    plaintext_findings = [finding[:3] for finding in scan(text) if not finding.layers]
    assert plaintext_findings == brute_force.find_plaintext_secrets(text)


def test_decodes_nested_encodings_and_maps_spans_to_source(spark):
    rows = []
    for encoder_names in product(ENCODERS, repeat=2):
        payload = " ".join(["password = no"] * 9 + [SECRET])
        for name in encoder_names:
            payload = ENCODERS[name](payload)
        rows.append((len(payload), f"é🙂 see\n{payload} for more"))
    for row in find_secrets(documents(spark, rows)).collect():
        assert "assign" in {secret["kind"] for secret in row["secrets"]}
        assert all(
            7 <= secret["start"] < secret["end"] <= 7 + row["doc_id"]
            for secret in row[-1]
        )


@pytest.mark.parametrize(
    ("hidden", "layers"),
    [
        (quote(SECRET), ["url"]),
        (quote(quote(quote(SECRET))), ["url"] * 3),
        ("&#112;ass\u200bword\uff1d\\x61bcde&#x66;", ["unicode"]),
        (base64.urlsafe_b64encode(b"token=abcdef").decode(), ["base64"]),
        (quote_plus(SECRET), ["url", "form"]),
        (quote_plus('token": "ma+de+up'), ["url", "form"]),
        (quote("to\u200bken\uff1dabcde\uff46"), ["url", "unicode"]),
        (r"token\": \"made\/up", ["unicode"]),
        (r"token\\\": \\\"made-up", ["unicode"] * 2),
        (
            base64.b64encode("token=abcdef".encode("utf-16-le")).decode(),
            ["base64", "utf-16"],
        ),
        (
            base64.b64encode("token=abcdef".encode("utf-16-be")).decode(),
            ["base64", "utf-16"],
        ),
        (
            ENCODERS["url"](ENCODERS["base64 gzip"](quote(SECRET))),
            ["url", "base64", "gzip", "url"],
        ),
    ],
)
def test_span_exactly_covers_encoded_secret(hidden, layers):
    (finding,) = scan(f"é%20 \u200b{hidden}\u200b, %41")
    assert (finding.kind, finding.start, finding.end) == ("assign", 6, 6 + len(hidden))
    assert finding.layers == layers


def test_decodes_base64_with_line_wraps_or_path_prefix():
    wrapped = base64.encodebytes(f"{'.' * 50}{SECRET}".encode()).decode()
    assert [finding.layers for finding in scan(wrapped)] == [["line wrap", "base64"]]
    assert [
        finding.start for finding in scan(f"/path/{ENCODERS['base64'](SECRET)}")
    ] == [6]


def test_decodes_wrapped_base64_in_string_literal():
    literal = json.dumps(base64.encodebytes(f"{'.' * 50}{SECRET}".encode()).decode())
    assert [finding.layers for finding in scan(literal)] == [
        ["unicode", "line wrap", "base64"]
    ]


def test_random_binary_data_yields_few_spurious_layers():
    noise = Random(0).randbytes(200_000)
    decoded = Layer(noise.decode("latin-1"), "base64", Layer(""))
    assert len(list(inner_layers(decoded, lambda: 1 << 20))) < 10
    payload = base64.b64encode(
        noise + b"\0" + quote(SECRET).encode() + b"\0" + noise
    ).decode()
    assert [finding.layers for finding in scan(payload)] == [["base64", "url"]]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer, budget):
        yield Layer(layer.text[::-1], "mirror", layer, lambda *_: (0, len(layer.text)))

    monkeypatch.setattr(secret_scan, "inner_layers", reverse_layer)
    assert [(finding.kind, finding.layers) for finding in scan(SECRET[::-1])] == [
        ("assign", ["mirror"])
    ]


@pytest.mark.parametrize("name", [name for name in ENCODERS if " " in name])
def test_reports_decompression_bomb_and_adjacent_secret(name):
    bomb = ENCODERS[name](" " * 3_000_000)
    payload = ENCODERS["base64 gzip"](SECRET)
    findings = [secret[:3] for secret in scan(f"{bomb} {payload}")]
    offset = len(bomb) + 1
    assert findings == [
        ("oversized", 0, len(bomb)),
        ("assign", offset, offset + len(payload)),
    ]


def test_malformed_encodings_and_ordinary_text_yield_no_findings(spark):
    # Deliberately truncate the encoded payloads.
    texts = [encode("nothing to see here " * 5)[:-9] for encode in ENCODERS.values()]
    texts += [
        r"100% \uZZZZ \UFFFFFFFF &#9999999; \ud800",
        "Donaudampfschifffahrt",
        "token: short",
    ]
    texts += ["%20" + "x^" * 50_000, "\u200b"]
    findings_df = find_secrets(documents(spark, enumerate(texts)))
    assert_rows(findings_df.select("secrets"), [([],)] * len(texts))
