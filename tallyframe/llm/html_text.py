"""Column expressions for extracting visible text from HTML."""

import html
import json
from collections.abc import Iterable
from html.entities import html5, name2codepoint

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    instr,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tallyframe.functions.arrays import let, long_array

# HTML elements that a browser renders on their own lines.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    "|section|table|td|th|title|tr|ul"
)
_BLOCK_TAG_PATTERN = rf"/?+(?:{_BLOCK_TAG_NAMES})"
# Attributes after a tag name. A quoted value starts only after an equals sign and may contain angle brackets.
_ATTRIBUTES_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+[^>=]*+)*+"""
_COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\z))|[!?][^>]*+>?"
_SCRIPT_PATTERN = rf"(?<script>script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\k<script>(?=[\s/>])[^>]*+>?|\z)"
_BLOCK_WITH_ATTRIBUTES_PATTERN = (
    rf"(?<opening><{_BLOCK_TAG_PATTERN})[\s/]{_ATTRIBUTES_PATTERN}(?<closing>>)"
)
_OTHER_TAG_PATTERN = rf"/?+[a-z]{_ATTRIBUTES_PATTERN}>?"
# All markup except attribute-free block tags. For other block tags, the groups capture the tag without its attributes.
_MARKUP_PATTERN = rf"(?is)(?=<)(?!<{_BLOCK_TAG_PATTERN}>)(?:{_BLOCK_WITH_ATTRIBUTES_PATTERN}|<(?:{_COMMENT_PATTERN}|{_SCRIPT_PATTERN}|{_OTHER_TAG_PATTERN}))"
_LINE_BREAK_PATTERN = rf"(?i)<{_BLOCK_TAG_PATTERN}>(?:\s*+<{_BLOCK_TAG_PATTERN}>)*+\s*+"

_NUMERIC_REFERENCE_PATTERN = r"\A#(?:[0-9]++|[xX][0-9a-fA-F]++);?"
# Some legacy entity names are also recognised without a trailing semicolon.
_BARE_REFERENCE_PATTERN = rf"\A(?:{'|'.join(sorted((name for name in html5 if name[-1] != ';'), key=len, reverse=True))})"
_MAX_CODE_POINT = 0x10FFFF
_SURROGATES = (0xD800, 0xDFFF)
_NON_CHARACTERS = (0xFDD0, 0xFDEF)
# References to control characters below this code point are dropped or decoded as Windows-1252.
_FIRST_REGULAR_CODE_POINT = 0xA0
_SPARK_HASH_SEED = 42


def extract_visible_text(html_col: str) -> Column:
    """Extract visible text from HTML, with one line per block and character references decoded; null for null input.

    As in a browser, an unclosed tag, comment or script hides the rest of the page. Runtime is linear in the length of
    the page.
    """
    stripped = regexp_replace(html_col, _MARKUP_PATTERN, "${opening}${closing}")
    return unescape_html(trimmed(regexp_replace(stripped, _LINE_BREAK_PATTERN, "\n")))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return trim(text, lit(" \t\r\n"))


def unescape_html(text: Column) -> Column:
    """Decode named, decimal and hexadecimal character references according to the HTML5 rules."""
    entities = _entities_by_name_hash()

    def decode_segment(segment: Column, idx: Column) -> Column:
        def replace_reference(reference: Column, character: Column) -> Column:
            return concat(character, substr(segment, length(reference) + 1))

        name = left(segment, instr(segment, ";"))
        numeric, bare = (
            regexp_extract(segment, pattern, 0)
            for pattern in (_NUMERIC_REFERENCE_PATTERN, _BARE_REFERENCE_PATTERN)
        )
        by_name = (
            when(ref != "", replace_reference(ref, entities[xxhash64(ref)]))
            for ref in (name, bare)
        )
        by_code = when(
            numeric != "",
            replace_reference(
                numeric, let(_parse_code_point(numeric), _decode_code_point)
            ),
        )
        literal = concat(lit("&"), segment)
        return when(idx == 0, segment).otherwise(coalesce(by_code, *by_name, literal))

    return array_join(transform(split(text, "&"), decode_segment), "")


def _parse_code_point(reference: Column) -> Column:
    """Parse the code point of a numeric reference; null if it has more than seven significant digits."""
    digits = regexp_extract(reference, r"\A#[xX]?0*([0-9a-fA-F]{1,7});?\z", 1)
    return (
        when(reference.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _decode_code_point(code: Column) -> Column:
    low_code_lookup = _string_array(
        html.unescape(f"&#{number};") for number in range(_FIRST_REGULAR_CODE_POINT)
    )
    utf32_with_bom = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    return (
        when(
            code.isNull() | (code > _MAX_CODE_POINT) | code.between(*_SURROGATES),
            "\ufffd",
        )
        .when(code < _FIRST_REGULAR_CODE_POINT, low_code_lookup[code])
        .when(code.between(*_NON_CHARACTERS) | (code % 0x10000 >= 0xFFFE), "")
        .otherwise(decode(utf32_with_bom, "UTF-32"))
    )


def _entities_by_name_hash() -> Column:
    """Build the entity lookup. Spark scans maps linearly, so keys are numeric hashes and common entities come first."""
    names = sorted(
        html5, key=lambda name: name2codepoint.get(name[:-1], _MAX_CODE_POINT)
    )
    hashes = (
        int.from_bytes(
            xxhash.xxh64_digest(name.encode(), _SPARK_HASH_SEED), signed=True
        )
        for name in names
    )
    return map_from_arrays(
        long_array(hashes), _string_array(html5[name] for name in names)
    )


def _string_array(values: Iterable[str]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<string>")
