"""Column functions for trimming, splitting, normalizing and matching strings."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark import presets

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def _starts_with_visible_ascii(text: Column) -> Column:
    """Check whether the first character is visible ASCII, a fast path that lets most rows skip slower functions."""
    return F.ascii(text).between(0x21, 0x7E)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_value(value: Column | str) -> Column:
    """Apply ``strip`` with a fast path. Evaluates its input repeatedly, so use on stored columns or array elements."""
    value = as_column(value)
    is_trimmed = _starts_with_visible_ascii(value) & _starts_with_visible_ascii(
        F.substring(value, -1, 1)
    )
    return F.when(is_trimmed, value).otherwise(strip(value))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the text contains a regex match, using Unicode character classes. Null never matches."""
    return as_column(text).rlike(f"(?U){pattern}").eqNullSafe(True)


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only strings, and true otherwise."""
    return _starts_with_visible_ascii(as_column(text)).eqNullSafe(True) | matches(
        text, r"\S"
    )


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(value, F.lit(default))


def split_once(text: Column | str, separator: str) -> tuple[Column, Column]:
    """Split on the first separator. The second part is null if the separator is absent."""
    parts = F.split(text, re.escape(separator), 2)
    return F.get(parts, 0), F.get(parts, 1)


def category_names(uris: Column | str, default: str = presets.OTHER_CATEGORY) -> Column:
    """Convert ``uri#Park|uri#Trail`` to ``Park; Trail``, using the default if the result is null or empty."""
    names = F.transform(
        F.split(uris, r"\|"), lambda uri: F.substring_index(uri, "#", -1)
    )
    return fill_null(
        empty_as_null(F.array_join(F.transform(names, strip_value), "; ")), default
    )


def distinct_non_null(texts: Column | str) -> Column:
    """Remove nulls and duplicates from a string array, preserving first-seen order.

    This supports Spark codegen, whereas ``array_compact`` forces interpreted evaluation, including of its inputs.
    """
    return F.array_except(texts, F.array(F.lit(None).cast("string")))


def distinct_items(text: Column | str, separator: str = ";") -> Column:
    """Split a delimited string into distinct, trimmed, non-empty items, preserving first-seen order."""
    items = F.transform(F.split(text, re.escape(separator)), strip_value)
    return F.array_distinct(F.array_remove(items, ""))


def normalize_name(text: Column | str, letters: str = presets.NAME_LETTERS) -> Column:
    """Lowercase, replace each run of characters outside ``letters`` with a space, and trim. Null becomes ``''``."""
    return fill_null(F.trim(F.regexp_replace(F.lower(text), f"[^{letters}]+", " ")), "")


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring."""
    conditions = (as_column(text).contains(keyword) for keyword in keywords)
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)
