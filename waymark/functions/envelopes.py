"""Schemaless JSON parsing that distinguishes missing keys, nulls and numbers, and preserves number formatting.

Before a document is parsed, each scalar is encoded as a type-tagged string: ``"text"`` becomes ``"=text"`` and
``1.50`` becomes ``"1.50="``. An *encoded value* is a tagged scalar, or the JSON text of an object or array of
tagged scalars. For duplicate keys, the last value is used. Results don't depend on the session configuration.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_LITERAL = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null)(?=\s*+[,}\]])"
)
# Captures the punctuation and keys between the end of the previous match and the next scalar.
_UP_TO_SCALAR = rf'\G((?:[\s{{}}\[\],:]++|"{_STRING_CONTENT}"(?=\s*+:))*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def is_object(value: Column) -> Column:
    return value.startswith("{").eqNullSafe(True)


def get_member(value: Column, key: str) -> Column:
    """Return an object's encoded value for ``key``. A missing key yields SQL null; a JSON null does not."""
    return F.from_json(value, f"`{key}` string", _STRICT_JSON_OPTIONS)[key]


def parse_json_document(text: Column | str) -> Column:
    """Parse the text into an encoded value. Return null unless it is exactly one well-formed JSON value."""
    encoded = F.regexp_replace(
        text, f'{_UP_TO_SCALAR}(?:"({_STRING_CONTENT})"|({_LITERAL}))', '$1"$3=$2"'
    )
    # The parser stops after one value, so append a sentinel to check that it consumed the whole input.
    # Numbers in the input are already encoded as strings, so they can't be mistaken for the sentinel.
    parsed = F.from_json(
        F.concat(F.lit("["), encoded, F.lit(",0]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return _bind_once(
        parsed,
        lambda parts: F.when(
            (F.size(parts) == 2) & (F.get(parts, 1) == "0"), F.get(parts, 0)
        ),
    )


def get_envelope_items(response: Column) -> Column:
    """Return the array under ``records`` if that key exists, else under ``results``. Non-arrays yield null."""
    return F.from_json(
        F.coalesce(get_member(response, "records"), get_member(response, "results")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )


def get_item_fields(item: Column) -> Column:
    """Return the item's ``fields`` object if it has one, otherwise the item itself."""
    return _bind_once(
        get_member(item, "fields"),
        lambda nested: F.when(is_object(nested), nested).otherwise(item),
    )


def get_member_text(value: Column, key: str) -> Column:
    """Return the value for ``key`` as a string: ``''`` if missing, null for JSON null, JSON text for a non-string."""

    def decode_value(encoded: Column) -> Column:
        container = F.regexp_replace(
            encoded,
            f'{_UP_TO_SCALAR}(?:(")=({_STRING_CONTENT}")|"([^"=]++)=")',
            "$1$2$3$4",
        )
        return (
            F.when(encoded.isNull(), "")
            .when(encoded.startswith("="), F.substr(encoded, F.lit(2)))
            .when(encoded == "null=", F.lit(None))
            .when(encoded.endswith("="), F.substring_index(encoded, "=", 1))
            .otherwise(container)
        )

    return _bind_once(get_member(value, key), decode_value)
