"""Extract links and table cells from HTML using Spark's regex functions.

Each pattern scans the whole page tag by tag, which skips false matches inside comments, scripts or
another tag's quoted attribute. No pattern backtracks, so run time is linear in the page size
and long pages cannot overflow the stack. Tables nested in a cell are not supported.
"""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from draftlens.functions.columns import let

# The atomic group "(?>[^x]*)" is equivalent to the possessive "[^x]*+", but is much faster on the JVM.
_TEXT = r"(?>[^<]*)"
_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?>"[^"]*"?|'[^']*'?|[^\s>]*)"""
_CAPTURED_VALUE = r"""(?>["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)["']?)"""
_ATTRIBUTE = rf"(?>[^\s/>][^\s/>=]*)(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?>[^>=]*)(?:=\s*+{_VALUE}(?>[^>=]*))*+"

_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT = "|".join(
    rf"{tag}{_NAME_END}.*?(?=</{tag}{_NAME_END}|\z)" for tag in ("script", "style")
)
_MARKUP = rf"<(?>/[a-z]+>|{_COMMENT}|{_SCRIPT}|/?[a-z]{_ATTRIBUTES}>?|[!?][^>]*>?)"

_ROW_END = rf"</?t(?:r|able|body|head|foot){_NAME_END}"
_CELL_END = rf"</?t(?:d|h|r|able|body|head|foot){_NAME_END}"

# HTML 4 named entities, plus the HTML5 entities for ASCII characters such as "&percnt;".
_NAMED_ENTITIES = {
    f"&{name}": text
    for name, text in html5.items()
    if name.rstrip(";") in name2codepoint or text.isascii()
}
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[a-zA-Z0-9]*+[;=]?|[^&]++"
_REPLACEMENT_CHARACTER = "�"


def extract_attribute_values(html: Column, tag: str, attribute: str) -> Column:
    """Return the decoded ``attribute`` value of every ``tag`` element that has one, in document order."""
    values = regexp_extract_all(html, lit(_next_element_pattern(tag, attribute)), 1)
    return transform(values, decode_entities)


def extract_rows_with_attribute(
    html: Column, attribute: str, cell_index: int
) -> Column:
    """Return a ``(mark, text)`` struct for each table row that has ``attribute``, in document order.

    ``mark`` is the attribute value. ``text`` is the text of the ``td`` at the zero-based ``cell_index``,
    including text in nested tags; it is empty if the row has too few cells.
    """
    next_cell = (
        _content_before_pattern(f"<td{_NAME_END}|{_ROW_END}", shortcut="</td>")
        + f"<td(?>>|{_ATTRIBUTES}>)"
    )
    target_cell = rf"(?:(?:{next_cell}){{{cell_index + 1}}}({_content_before_pattern(_CELL_END)}))?+"
    # Rewrite the page in one pass as alternating attribute values and cells, delimited by NUL (invalid in HTML).
    sanitized_html = replace(html, lit("\0"), lit(_REPLACEMENT_CHARACTER))
    delimited = regexp_replace(
        sanitized_html, _next_element_pattern("tr", attribute) + target_cell, "$1\0$2\0"
    )

    def build_rows(parts: Column) -> Column:
        def build_row(_: Column, index: Column) -> Column:
            attribute_value = parts[2 * index]
            cell_html = parts[2 * index + 1]
            return struct(
                decode_entities(attribute_value).alias("mark"),
                extract_text(cell_html).alias("text"),
            )

        return transform(F.slice(parts, 1, shiftright(size(parts), 1)), build_row)

    return let(split(delimited, "\0"), build_rows)


def extract_text(fragment: Column) -> Column:
    """Return the visible text of an HTML fragment, with tags and comments stripped and entities decoded."""
    return let(regexp_replace(fragment, f"(?is){_MARKUP}", ""), decode_entities)


def decode_entities(text: Column) -> Column:
    """Decode numeric and common named entities in one pass. Unknown names are left unchanged."""
    pieces = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(pieces, _decode_entity), "")
    ).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    entity_map = from_json(lit(json.dumps(_NAMED_ENTITIES)), "MAP<STRING, STRING>")
    digits = btrim(piece, lit("&#xX;"))
    return (
        when(~piece.startswith("&"), piece)
        .when(
            piece.rlike("^&#[0-9]"), let(digits.try_cast("long"), _code_point_to_char)
        )
        .when(
            piece.rlike("^&#[xX]0*+[0-9a-fA-F]{1,6};?$"),
            let(conv(digits, 16, 10).cast("long"), _code_point_to_char),
        )
        .when(piece.startswith("&#"), _REPLACEMENT_CHARACTER)
        .otherwise(coalesce(try_element_at(entity_map, piece), piece))
    )


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return when(is_valid, character).otherwise(_REPLACEMENT_CHARACTER)


def _content_before_pattern(stop_pattern: str, shortcut: str | None = None) -> str:
    """Build a regex that matches text and markup up to the next tag matching ``stop_pattern``.

    ``shortcut`` is a fast path for common tags that are known not to match ``stop_pattern``.
    """
    other_tag = rf"(?!{stop_pattern})(?:{_MARKUP}|<)"
    return rf"{_TEXT}(?:(?:{f'{shortcut}|' if shortcut else ''}{other_tag}){_TEXT})*+"


def _start_tag_pattern(tag: str, attribute: str, value_pattern: str) -> str:
    """Build a regex for a complete start tag. If an attribute is duplicated, the first is used, as in browsers."""
    name_pattern = rf"{attribute}(?=[\s/>=])"
    return rf"<{tag}[\s/]++(?:(?!{name_pattern}){_ATTRIBUTE}[\s/]*+)*+{name_pattern}(?:\s*+=\s*+{value_pattern})?+{_ATTRIBUTES}>"


def _next_element_pattern(tag: str, attribute: str) -> str:
    """Build a regex that resumes from the previous match and captures ``attribute`` of the next matching element."""
    skip_pattern = _content_before_pattern(
        _start_tag_pattern(tag, attribute, _VALUE), shortcut="</?td>"
    )
    return (
        rf"(?is)\G{skip_pattern}{_start_tag_pattern(tag, attribute, _CAPTURED_VALUE)}"
    )
