"""Parse captured HTML with JVM-side regular expressions.

Input is expected to be browser-serialized HTML: lowercase tags, closed elements and double-quoted attributes.
The patterns use possessive quantifiers to avoid backtracking and stack overflows on long pages.
"""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.text import contains_any, evaluate_once

# The rest of a tag after its name; a quoted attribute may contain ">".
_TAG_TAIL_PATTERN = r'(?:[^>"]++|"[^"]*+")*+>'
_ANY_TAG_PATTERN = f"<[a-zA-Z/!]{_TAG_TAIL_PATTERN}"
# The first pattern matches text and whole tags up to the next comment or script, which the second matches.
_VISIBLE_MARKUP_PATTERN = (
    rf"(?:[^<]++|<(?!!--|script[\s>])(?:[a-zA-Z]{_TAG_TAIL_PATTERN})?+)*+"
)
_COMMENT_OR_SCRIPT_PATTERN = r"<(?:!--.*?(?:-->|\z)|script.*?(?:</script\s*>|\z))"

_ENTITY_OR_TEXT_PATTERN = (
    r"&(?:#[0-9]{1,8}|#[xX][0-9a-fA-F]{1,8}|[a-zA-Z][a-zA-Z0-9]*+);|&|[^&]++"
)
# NUL-delimited lookup of each entity name and its 1-2 characters. The search is linear, so common names come first.
_COMMON_ENTITY_NAMES = ("amp;", "nbsp;", "lt;", "gt;", "quot;")
_NAMED_ENTITIES = "".join(
    f"\0&{name}{html5[name]}"
    for name in (*_COMMON_ENTITY_NAMES, *html5)
    if name.endswith(";")
)
# HTML decodes numeric references to C1 control characters as Windows-1252, where that encoding defines them.
_CP1252_CHARACTERS = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(0x80, 0xA0)
}


def strip_comments_and_scripts(html: Column) -> Column:
    """Remove comments and scripts, whose contents must not be parsed as elements."""
    stripped = F.regexp_replace(
        html,
        rf"(?s)\G({_VISIBLE_MARKUP_PATTERN})(?:{_COMMENT_OR_SCRIPT_PATTERN}|\z)",
        "$1",
    )
    return F.when(contains_any(html, ("<!--", "<script")), stripped).otherwise(html)


def _element_pattern(tag: str) -> str:
    return rf"<{tag}(?=[\s>]){_TAG_TAIL_PATTERN}((?:[^<]++|<(?!/{tag}\s*>))*+)(?:</{tag}\s*>)?"


def elements(html: Column, tag: str) -> Column:
    """Return the outer HTML of every element whose name matches the pattern ``tag``, in document order."""
    return F.regexp_extract_all(html, F.lit(_element_pattern(tag)), 0)


def contents(html: Column, tag: str) -> Column:
    """Return the inner HTML of every element whose name matches the pattern ``tag``, in document order."""
    return F.regexp_extract_all(html, F.lit(_element_pattern(tag)), 1)


def split_after_elements(html: Column, tag: str) -> Column:
    """Split the HTML on each closing ``tag``, keeping the fragments that contain an opening one.

    This is several times faster than :func:`contents`. Fragments include the markup preceding the element, which is
    safe for tables and rows because their cells cannot occur there.
    """
    return F.filter(
        F.split(html, f"</{tag}>"),
        lambda part: part.contains(f"<{tag}>") | part.rlike(rf"<{tag}\s"),
    )


def extract_raw_attribute(element: Column, name: str) -> Column:
    """Return the undecoded value of the opening tag's attribute named exactly ``name``, or null if it is absent."""
    pattern = rf'\A<(?:"[^"]*+"|[^\s>"]++|\s(?!{name}[\s=>/]))*+\s{name}(?:\s*=\s*"([^"]*+)")?'
    return F.get(F.regexp_extract_all(element, F.lit(pattern), 1), 0)


def extract_attribute(element: Column, name: str) -> Column:
    """Return the result of :func:`extract_raw_attribute` with HTML entities decoded."""
    return _decode_fragment(element, extract_raw_attribute(element, name))


def character(code_point: Column) -> Column:
    """Convert a Unicode code point to a character, or null for surrogates and out-of-range values."""
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.decode(
        F.unhex(F.lpad(F.hex(F.when(is_valid, code_point)), 8, "0")), "UTF-32"
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric and named HTML entities in a single pass, leaving unknown ones unchanged."""
    return _decode_fragment(text, text)


def _decode_fragment(markup: Column, fragment: Column) -> Column:
    """Decode entities in a ``fragment`` of ``markup``. Most markup has no ampersand and skips decoding."""

    def lookup_named_entity(token: Column) -> Column:
        entities = F.lit(_NAMED_ENTITIES)
        value_start = (
            F.nullifzero(F.instr(entities, F.concat(F.lit("\0"), token)))
            + F.length(token)
            + 1
        )
        return F.substring_index(F.substr(entities, value_start, F.lit(2)), "\0", 1)

    def decode_token(token: Column) -> Column:
        digits = F.btrim(token, F.lit("&#xX;"))
        code_point = (
            F.when(token.rlike("^&#[xX]"), F.conv(digits, 16, 10))
            .otherwise(digits)
            .try_cast("int")
        )
        char = evaluate_once(code_point, character)
        char = F.translate(
            char, "".join(_CP1252_CHARACTERS), "".join(_CP1252_CHARACTERS.values())
        )
        is_named = token.startswith("&") & token.endswith(";")
        return F.coalesce(
            F.when(token.startswith("&#"), char).when(
                is_named, lookup_named_entity(token)
            ),
            token,
        )

    decoded = F.array_join(
        F.transform(
            F.regexp_extract_all(fragment, F.lit(_ENTITY_OR_TEXT_PATTERN), 0),
            decode_token,
        ),
        "",
    )
    return F.when(markup.contains("&"), decoded).otherwise(fragment)


def plain_text(markup: Column) -> Column:
    """Strip HTML tags and decode entities."""
    return _decode_fragment(
        markup,
        F.when(
            markup.contains("<"), F.regexp_replace(markup, _ANY_TAG_PATTERN, "")
        ).otherwise(markup),
    )


def visible_text(markup: Column) -> Column:
    """Return :func:`plain_text` trimmed, with whitespace runs (including no-break spaces) collapsed to one space."""
    return F.trim(F.regexp_replace(plain_text(markup), r"(?U)\s++", " "))
