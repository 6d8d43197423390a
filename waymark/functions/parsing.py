"""Lenient parsing of strings into typed values: malformed input becomes null instead of failing the job.

Results don't depend on the session's time zone or ANSI mode.
"""

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.text import as_column, strip

_DECIMAL = r"\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+"
_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_MINUTE = r"[T ]\d{2}:\d{2}"
_SECOND = r"(?::\d{2}(?:\.\d+)?)"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def _extract_finite_number(text: Column | str, pattern: str, group: int) -> Column:
    """Extract a group of a full match as a finite double. Using a 0- or 1-element array evaluates it only once."""
    numbers = F.regexp_extract_all(text, F.lit(rf"(?U)^{pattern}\z"), group).cast(
        "array<double>"
    )
    return F.get(F.array_remove(F.array_remove(numbers, math.inf), -math.inf), 0)


def parse_number(text: Column | str) -> Column:
    """Parse a finite dot-decimal number, ignoring surrounding whitespace. ``48,1``, ``NaN`` and ``1f`` yield null."""
    return _extract_finite_number(text, _DECIMAL, 1)


def nan_as_null(number: Column | str) -> Column:
    return F.when(~F.isnan(number), as_column(number))


def parse_point(text: Column | str) -> tuple[Column, Column]:
    """Parse ``lat, lon`` into latitude and longitude columns. Both are null for any other format."""
    pattern = f"{_DECIMAL},{_DECIMAL}"
    return _extract_finite_number(text, pattern, 1), _extract_finite_number(
        text, pattern, 2
    )


def parse_flag(
    value: Column | str, true_words: Iterable[str] = presets.TRUE_STRINGS
) -> Column:
    """Return true if the trimmed, lowercased value is in ``true_words``. Anything else, including null, is false."""
    return (
        F.lower(strip(as_column(value).cast("string")))
        .isin(*true_words)
        .eqNullSafe(True)
    )


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 date or timestamp (``T`` or space separator), assuming UTC if it has no offset."""
    text = as_column(text)
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    normalized = (
        F.when(text.rlike(rf"\A{_DAY}{_MINUTE}{_SECOND}{_OFFSET}\z"), text)
        .when(
            text.rlike(rf"\A{_DAY}{_MINUTE}{_SECOND}?\z"),
            F.concat(with_seconds, F.lit("Z")),
        )
        .when(text.rlike(rf"\A{_DAY}{_MINUTE}{_OFFSET}\z"), with_seconds)
        .when(text.rlike(rf"\A{_DAY}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def local_midnight(date: Column | str, time_zone: str) -> Column:
    """Return the timestamp at which a ``YYYY-MM-DD`` date starts in ``time_zone``."""
    date = as_column(date)
    epoch_days = F.unix_date(F.when(date.rlike(rf"\A{_DAY}\z"), date).try_cast("date"))
    return F.to_utc_timestamp(
        F.timestamp_seconds(epoch_days.cast("long") * 86_400), time_zone
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """An instant as ISO-8601 text in UTC, such as ``2024-02-29T23:00:00+00:00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = (
        epoch + F.unix_micros(timestamp) * F.lit(timedelta(microseconds=1))
    ).cast("string")
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def floor_divide(number: Column | str, divisor: int) -> Column:
    """Divide integers, rounding down. The result is exact for all 64-bit values."""
    number = as_column(number)
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )
