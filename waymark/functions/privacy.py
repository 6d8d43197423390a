"""Detect and mask potential personally identifiable information (PII) in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.text import as_column, has_text, matches


def names_a_person(
    text: Column | str, pattern: str = presets.PERSON_NAME_ACCENTED
) -> Column:
    """Check whether the text appears to contain a first and last name."""
    return matches(text, pattern)


def mask_name(
    name: Column | str,
    prefix: Column,
    number: Column | str,
    pattern: str = presets.PERSON_NAME_ACCENTED,
) -> Column:
    """Replace a likely personal name with ``prefix`` followed by ``number``."""
    masked_name = F.concat(prefix, as_column(number).cast("string"))
    return F.when(names_a_person(name, pattern), masked_name).otherwise(as_column(name))


def mask_description(description: Column | str, contains_pii: Column) -> Column:
    """Fully redact descriptions that contain PII, and fill missing descriptions with a placeholder."""
    return (
        F.when(contains_pii, presets.MASKED_DESCRIPTION)
        .when(has_text(description), as_column(description))
        .otherwise(presets.MISSING_DESCRIPTION)
    )


def is_identifiable(username: Column | str) -> Column:
    """Return true if the username doesn't match the safe pattern, e.g. an email address or a full name."""
    return ~as_column(username).rlike(rf"\A{presets.SAFE_USERNAME_PATTERN}\z")


def make_pseudonym(
    number: Column | str, prefix: str = presets.PSEUDONYM_PREFIX
) -> Column:
    return F.concat(F.lit(f"{prefix}_"), as_column(number).cast("string"))
