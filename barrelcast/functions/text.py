"""Text cleanup: white space, HTML tags, entities and escaping."""

from __future__ import annotations

from collections.abc import Callable
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space as Python's str.strip() sees it, including the non-breaking space.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"

# A character reference, or a stretch of text between two of them.
_REFERENCE_OR_TEXT = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]*;|&|[^&]+"
_NAMED = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'"}

# Characters escaped when readings are put into an HTML digest.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, like ``str.strip()``; ``trim`` only removes spaces."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", "")


def _character(code: Column) -> Column:
    """The character of a code point, null outside the range of characters."""
    valid = ((code > 0) & (code < 0xD800)) | ((code > 0xDFFF) & (code <= 0x10FFFF))
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))


def decode_entities(c: Column) -> Column:
    """Named and numeric character references decoded in one pass, so ``&amp;lt;`` gives ``&lt;``.

    References that name no character stay as they are.
    """
    named = F.create_map(*(F.lit(x) for pair in _NAMED.items() for x in pair))

    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"^&([A-Za-z][A-Za-z0-9]*);$", 1)
        hexadecimal = F.conv(F.regexp_extract(part, r"^&#[xX]([0-9a-fA-F]+);$", 1), 16, 10).cast("bigint")
        decimal = F.regexp_extract(part, r"^&#([0-9]+);$", 1).try_cast("bigint")
        character = (
            F.when(part.rlike(r"^&#[xX]"), _character(hexadecimal))
            .when(part.startswith("&#"), _character(decimal))
            .when(part.startswith("&"), F.element_at(named, name))
        )
        return F.coalesce(character, part)

    parts = F.regexp_extract_all(c, F.lit(f"({_REFERENCE_OR_TEXT})"), 1)
    return F.when(c.contains("&"), F.array_join(F.transform(parts, decoded), "")).otherwise(c)


def cell_text(c: Column, trim: bool = True) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, optionally stripped."""
    out = decode_entities(strip_tags(c))
    return strip_ws(out) if trim else out


def html_escape(c: Column) -> Column:
    out = c
    for char, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out
