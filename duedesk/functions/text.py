"""Text normalisation, length checks and truncation, following the circulation desk's rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    substring,
    translate,
    trim,
    when,
)

from duedesk.functions.columns import ColumnOrName, as_column

# A character outside the Basic Multilingual Plane, such as an emoji. It takes two UTF-16 code units.
_SUPPLEMENTARY_CHAR_PATTERN = r"[\x{10000}-\x{10FFFF}]"

_MIN_PHONE_DIGITS = 7
_MIN_ISBN_LENGTH = 10


def folded(text: ColumnOrName) -> Column:
    """Normalise text for comparison: lower-case it and trim trailing spaces, preserving accents."""
    return lower(rtrim(text))


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, the unit used for declared column widths."""
    return shiftright(octet_length(encode(text, "UTF-16LE")), 1)


def wider_than(text: ColumnOrName, width: int) -> Column:
    """Check whether text exceeds ``width`` UTF-16 code units. Skips re-encoding if its UTF-8 byte length fits."""
    return (octet_length(text) > width) & (utf16_length(text) > width)


def truncate_to_width(text: ColumnOrName, width: int) -> Column:
    """Truncate text to at most ``width`` UTF-16 code units without splitting a surrogate pair."""
    # Double each supplementary character so that the character count equals the code unit count. After
    # truncating, collapse each pair again and drop any unpaired character, since it did not fully fit.
    doubled = regexp_replace(text, _SUPPLEMENTARY_CHAR_PATTERN, "$0$0")
    truncated = regexp_replace(
        substring(doubled, 1, width),
        f"{_SUPPLEMENTARY_CHAR_PATTERN}({_SUPPLEMENTARY_CHAR_PATTERN}?)",
        "$1",
    )
    return when(octet_length(text) > width, truncated).otherwise(as_column(text))


def malformed_email(email: ColumnOrName) -> Column:
    """Return true unless the email matches x@y.z with non-empty x, y and z. Null input returns null."""
    return ~as_column(email).like("%_@_%._%")


def phone_key(phone: ColumnOrName) -> Column:
    """Normalise a phone number to its digits, or null for a placeholder (too few digits or all zeros)."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(
        (length(digits) >= _MIN_PHONE_DIGITS) & as_column(phone).rlike("[1-9]"), digits
    )


def isbn_key(isbn: ColumnOrName) -> Column:
    """Lower-case an ISBN and strip hyphens and spaces, returning null if the result is too short."""
    stripped = translate(isbn, "- ", "")
    return when(length(stripped) >= _MIN_ISBN_LENGTH, lower(stripped))


def word_set(text: ColumnOrName) -> Column:
    """Return the distinct words in the text, lower-cased and sorted. A word is a run of letters and digits."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(words))


def author_names(authors: ColumnOrName) -> Column:
    """Split an author list such as ``A. One, B. Two & C. Three`` into distinct lower-cased names."""
    names = split(trim(lower(authors)), " *[,&] *")
    return array_remove(array_distinct(names), "")
