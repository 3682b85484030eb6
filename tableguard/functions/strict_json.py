"""Strict JSON object parsing built on ``from_json``.

``from_json`` ignores trailing content after the first value and does not distinguish ``1`` from ``"1"`` in a string
field. Either would let a malformed model response or change set pass validation. To prevent this, every string token,
including keys, is prefixed with a tag before parsing, so a parsed value starts with the tag only if it was a string.
An untagged sentinel object, which the input cannot forge, is appended to verify that the parser consumed all the input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)

_TAG = "$"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_CLOSING_SENTINEL = ',{"closing": true}]'

UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}


def parse_object(text: Column, *keys: str) -> Column:
    """Parse the given keys from ``text``, returning null unless it is exactly one JSON object.

    For duplicate keys the last value is used. Access members with :func:`string_member` and :func:`object_list_member`.
    """
    tagged = regexp_replace(text, _STRING_TOKEN, rf'"\{_TAG}$1')
    parsed = from_json(
        concat(lit("["), tagged, lit(_CLOSING_SENTINEL)),
        f"ARRAY<STRUCT<{_build_schema_fields(keys)}, closing: BOOLEAN>>",
        _STRICT_OPTIONS,
    )
    # Bind the result to a lambda variable via a single-element array, so the text is parsed only once.
    return get(
        transform(
            array(parsed),
            lambda objects: when(get(objects, 1)["closing"], get(objects, 0)),
        ),
        0,
    )


def string_member(parsed: Column, key: str) -> Column:
    """Return a member's decoded value, or null if it is missing or not a string."""
    value = parsed[_TAG + key]
    return when(value.startswith(_TAG), substr(value, lit(len(_TAG) + 1)))


def boolean_member(parsed: Column, key: str) -> Column:
    """Return a member's value, or null if it is missing or not a boolean."""
    value = parsed[_TAG + key]
    return when(value.isin("true", "false"), value == "true")


def object_list_member(parsed: Column, key: str, *element_keys: str) -> Column:
    """Return a member as an array of :func:`parse_object`-style structs, or null if it is not a list of objects."""
    value = parsed[_TAG + key]
    return when(
        value.startswith("["),
        from_json(
            value,
            f"ARRAY<STRUCT<{_build_schema_fields(element_keys)}>>",
            _STRICT_OPTIONS,
        ),
    )


def _build_schema_fields(keys: tuple[str, ...]) -> str:
    return ", ".join(f"`{_TAG}{key}`: STRING" for key in keys)
