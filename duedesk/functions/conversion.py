"""Strict conversion of typed-in text. What doesn't convert gives null and never fails a job.

Spark's own casts are too lenient for this: they read ``2023-4`` and ``2023-04-05T10`` as dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType

from duedesk.functions.columns import ColumnOrName
from duedesk.schemas import DATE, INT, KEY, MONEY, TIMESTAMP

# Accepted format for each type, after trimming leading and trailing spaces.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    KEY: _INTEGER_PATTERN,
    MONEY: _INTEGER_PATTERN + r"(\.[0-9]+)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
}


def try_parse_text(text: ColumnOrName, target_type: DataType) -> Column:
    """Parse text as ``target_type``, returning null if it is malformed, invalid or out of range."""
    if target_type not in _TYPE_PATTERNS:
        raise ValueError(f"text cannot be converted to {target_type.simpleString()}")
    trimmed = trim(text)
    return when(
        trimmed.rlike(rf"\A{_TYPE_PATTERNS[target_type]}\z"),
        trimmed.try_cast(target_type),
    )
