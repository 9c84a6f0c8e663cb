"""Extract scalars from JSON strings that may be null, truncated or have an unexpected schema.

Scalars are returned as strings. Missing paths, JSON nulls, objects, arrays and malformed JSON all
return null. For duplicate keys, the last value is used.

JSON parsing dominates the cost of scanning health records, but servers emit nearly all of it in a
few fixed layouts. When a regex confirms such a layout, values are extracted by substring, which is
several times cheaper. All other input falls back to the JSON parser, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for a JSON string without escapes, and for a JSON number.
PLAIN_STRING_PATTERN = r'"[ !#-\[\]-\x{D7FF}]*"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Matches any string, and any number or boolean in a value position.
_SCALAR_PATTERN = (
    rf'"((?:[^"\\]++|\\.)*+)"|({NUMBER_PATTERN}|true|false)(?=\s*(?:[,\]}}]|\z))'
)
_SCALAR_MARKER = "="
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}


def parse_root_node(text: Column) -> Column:
    """Parse JSON into a *node* for :func:`get_node` and :func:`get_scalar`; null if malformed.

    Spark's parser returns nested objects as strings, reformats numbers, and ignores anything after
    the first value. To work around this, every scalar is first rewritten as a string with a marker
    prefix. No bare numbers remain, so an appended sentinel 0 is parsed as the second element only
    if the input is exactly one JSON value.
    """
    marked = F.regexp_replace(text, _SCALAR_PATTERN, f'"{_SCALAR_MARKER}$1$2"')
    wrapped = F.concat(F.lit("["), marked, F.lit(",0]"))
    values = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.get(F.filter(F.array(values), lambda arr: F.get(arr, 1) == "0"), 0)[0]


def get_node(node: Column, *path: str | int) -> Column:
    """Return the node at a path of member names and array indexes, or null if it is missing."""
    for segment in path:
        if isinstance(segment, int):
            node = F.get(F.from_json(node, "array<string>"), segment)
        else:
            node = F.from_json(node, f"`{_SCALAR_MARKER}{segment}` string")[
                _SCALAR_MARKER + segment
            ]
    return node


def get_scalar(node: Column) -> Column:
    """Return the node's value as a string, or null if it is not a scalar."""
    return F.get(F.split(node, f"^{_SCALAR_MARKER}", 2), 1)


def substring_between(text: Column, prefix: str, suffix: str = '"') -> Column:
    """Return the substring between the last ``prefix`` and the next ``suffix``."""
    return F.substring_index(F.substring_index(text, prefix, -1), suffix, 1)


def extract_last_string(text: Column) -> Column:
    """Extract the last quoted string from JSON that contains no escape sequences."""
    return F.substring_index(F.substring_index(text, '"', -2), '"', 1)


def extract_member_text(text: Column, member: str) -> Column:
    """Extract one member of a name, telecom or coding object as a string.

    The fast path handles the common layout: a string member with at most one other on each side.
    """
    sibling_pattern = rf'"\w+": ?{PLAIN_STRING_PATTERN}'
    fast_path_pattern = rf'^\{{(?:{sibling_pattern}, ?)?"{member}": ?{PLAIN_STRING_PATTERN}(?:, ?{sibling_pattern})?\}}\z'
    after_key = F.substring_index(text, f'"{member}":', -1)
    fast_path_value = F.substring_index(F.substring_index(after_key, '"', 2), '"', -1)
    parsed_value = get_scalar(get_node(parse_root_node(text), member))
    return F.when(text.rlike(fast_path_pattern), fast_path_value).otherwise(
        parsed_value
    )


def extract_member_texts(elements: Column | str, member: str) -> Column:
    """Apply :func:`extract_member_text` to every element of an array."""
    return F.transform(elements, lambda element: extract_member_text(element, member))


def parse_struct(text: Column, fields: str, whole: bool = False) -> Column:
    """Parse a JSON object into a struct of ``fields``, using the last value for duplicate keys.

    A type mismatch nulls that field, or the entire result if ``whole`` is set.
    """
    # Use the input's hash as a sentinel. The input can't contain its own hash, so the sentinel is
    # the second element only if the input is a single JSON value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"in":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    schema = f"`in` array<struct<{fields}, seal string>>, irregular string"

    def is_valid(result: Column) -> Column:
        is_single_value = F.get(result["in"], 1)["seal"] == sentinel
        return (
            is_single_value & result["irregular"].isNull() if whole else is_single_value
        )

    parsed = F.filter(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return F.get(parsed, 0)["in"][0]


def may_contain_any(text: Column, values: Iterable[str]) -> Column:
    """Build a cheap pre-parse filter that is false only if no scalar can be in ``values``.

    Escape sequences can encode a value differently, so any input with a backslash passes.
    """
    return reduce(or_, (text.contains(value) for value in (*values, "\\")))
