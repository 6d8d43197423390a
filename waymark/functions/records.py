"""Parse fields from delimited records stored in a string column.

``from_csv`` doesn't expose a record's field count, which determines whether the record is rejected.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.text import empty_as_null


def split_raw_fields(record: Column | str, separator: str) -> Column:
    """Split a record into fields, preserving quotes. Quoted fields may contain separators and line breaks."""
    escaped_sep = re.escape(separator)
    field_pattern = (
        rf'\G("(?:[^"]++|"")*+"(?={escaped_sep})|[^{escaped_sep}]*+){escaped_sep}'
    )
    return F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(field_pattern), 1
    )


def field_value(raw_field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    is_quoted = raw_field.startswith('"') & raw_field.endswith('"') & (raw_field != '"')
    unquoted = F.replace(
        F.substr(raw_field, F.lit(2), F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_as_null(F.when(is_quoted, unquoted).otherwise(raw_field))
