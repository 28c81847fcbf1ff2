"""Extract links from stored HTML pages and resolve them to absolute URLs."""

from __future__ import annotations

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName, as_column

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+>"

# Comments, scripts and other tags are matched too, so that anchors embedded in them are skipped.
_MARKUP = "(?is)" + "|".join(
    (
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        r"<script[\s/>].*?(?:</script|\z)",
        r"<style[\s/>].*?(?:</style|\z)",
        rf"<a(?=[\s/])(?:(?![\s/]*+href[\s/>=]){_ATTRIBUTE})*+"
        rf"[\s/]*+href\s*+=\s*+((?>{_ATTRIBUTE_VALUE})){_TAG_END}",
        rf"<[a-z][^\s/>]*+{_TAG_END}",
    )
)

_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+[;=]?|[^&]++"

# Lookups for named entities and for numeric entities 128-159, which HTML decodes as Windows-1252.
_NAMED_ENTITIES = {f"&{name}": character for name, character in html5.items()}
_WINDOWS_1252_CHARACTERS = "".join(
    html.unescape(f"&#{code};") for code in range(128, 160)
)

# The five URL components (RFC 3986, appendix B), each captured with its delimiter.
_URL_PARTS = ("scheme", "authority", "path", "query", "fragment")
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def extract_links(page_html: ColumnOrName) -> Column:
    """Extract the decoded, non-empty href of every anchor in a page, in document order."""
    hrefs = F.array_remove(F.regexp_extract_all(page_html, F.lit(_MARKUP), 1), "")
    unquoted = F.transform(
        hrefs, lambda v: F.regexp_replace(v, r"""(?s)\A(["'])(.*)\1\z""", "$2")
    )
    return F.array_remove(F.transform(unquoted, unescape_attribute), "")


def unescape_attribute(value: Column) -> Column:
    """Decode entities such as ``&amp;`` and ``&#233;``. As in browsers, ``&copy=1`` is kept."""
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            F.when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                F.coalesce(F.try_element_at(entity_map, token), token),
            )
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(value, F.lit(_ENTITY_OR_TEXT), 0)
    decoded = F.array_join(F.transform(tokens, decode_token), "")
    ampersands_decoded = F.replace(value, F.lit("&amp;"), F.lit("&"))
    return F.when(value.rlike("&(?!amp;)"), decoded).otherwise(ampersands_decoded)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"\A&#([0-9]+)", 1)
    hexadecimal = F.conv(
        F.regexp_extract(entity, r"\A&#[xX]0*(\w{1,6});?\z", 1), 16, 10
    )
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return (
        F.when(
            code_point.between(128, 159),
            F.lit(_WINDOWS_1252_CHARACTERS).substr(code_point - 127, F.lit(1)),
        )
        .when(is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def split_url(url: ColumnOrName) -> Column:
    """Split a URL into a struct of its five components. Missing components are empty strings."""
    return F.struct(
        *(
            F.regexp_extract(url, _URL_PATTERN, group).alias(part)
            for group, part in enumerate(_URL_PARTS, start=1)
        )
    )


def resolve_url(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve a link against a base URL per RFC 3986. Both inputs are ``split_url`` structs."""
    base, link = as_column(base), as_column(link)
    has_scheme = link["scheme"] != ""
    has_host = has_scheme | (link["authority"] != "")
    is_same_page = ~has_host & (link["path"] == "")

    def resolve_part(name: str, use_link: Column) -> Column:
        return F.when(use_link, link[name]).otherwise(base[name])

    base_dir = F.when((base["authority"] != "") & (base["path"] == ""), "/").otherwise(
        F.regexp_extract(base["path"], r"(?s)\A.*/", 0)
    )
    merged_path = F.when(
        has_host | link["path"].startswith("/"), link["path"]
    ).otherwise(F.concat(base_dir, link["path"]))
    return F.concat(
        resolve_part("scheme", has_scheme),
        resolve_part("authority", has_host),
        F.when(is_same_page, base["path"]).otherwise(_remove_dot_segments(merged_path)),
        resolve_part("query", ~is_same_page | (link["query"] != "")),
        link["fragment"],
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"(?:[^/]+|(?<=/))/\z", "")
        return (
            F.when(segment.isin(".", "./"), acc)
            .when(segment.isin("..", "../"), parent)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(path, F.lit("[^/]*/|[^/]+"), 0)
    has_dot_segments = path.rlike(r"(?<![^/])\.\.?(?![^/])")
    return F.when(
        has_dot_segments, F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)
