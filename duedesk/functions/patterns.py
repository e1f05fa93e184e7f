"""Title search patterns.

The first 20 characters of the untrimmed search text are matched case-insensitively anywhere in a title:

* ``%`` matches any sequence of characters and ``_`` any single character;
* ``[abc]`` or ``[a-c]`` matches one character in the set and ``[^abc]`` one character outside it;
* everything else is literal, including backslash, as are ``%``, ``_`` and ``[`` inside brackets;
* an unclosed or empty bracket matches nothing, and an empty string matches everything.

Spark's LIKE has no character classes, so patterns are translated to regular expressions. The translation
is a SQL string, so DataFrame jobs and SQL functions can share it and Spark can constant-fold literal searches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, expr, length, split, struct, transform

PATTERN_LENGTH = 20

# Ordered rules that replace pattern syntax with placeholders. Patterns are lower-cased, so capital letters
# are safe placeholders: O or N opens a plain or negated character class and C closes it, F..T..E is a range,
# M matches any sequence, S matches a single character, and X never matches.
_PLACEHOLDER_RULES = (
    (r"\[([^\]]*)\]", "O$1C"),
    (r"O\^", "N"),
    (r"([^ONC])-([^ONC])(?=[^ON]*C)", "F$1T$2E"),
    (r"%(?![^ON]*C)", "M"),
    (r"_(?![^ON]*C)", "S"),
    (r"\[(?![^ON]*C)|[ON]C", "X"),
    (r"\p{Punct}", r"\\$0"),
)
# Regex fragment for each placeholder. A range is the intersection of ">= start" and "<= end", so a
# reversed range is empty instead of an error. The text between two % is an atomic group, so that many
# wildcards cannot cause catastrophic backtracking.
_PLACEHOLDER_EXPANSIONS = (
    ("O", "["),
    ("N", "[^"),
    ("C", "]"),
    ("F", "[["),
    ("T", r"-\x{10ffff}]&&[\x00-"),
    ("E", "]]"),
    ("M", ")(?>.*?"),
    ("S", "."),
    ("X", "(?!)"),
)


def _pattern_sql(search_expr: str) -> str:
    return f"lower(substring({search_expr}, 1, {PATTERN_LENGTH}))"


def search_regex_sql(search_expr: str) -> str:
    """Build SQL that translates the search text in a SQL expression to a regex for lower-cased titles."""
    sql = _pattern_sql(search_expr)
    for regex, replacement in _PLACEHOLDER_RULES:
        sql = f"regexp_replace({sql}, r'{regex}', r'{replacement}')"
    for placeholder, regex in _PLACEHOLDER_EXPANSIONS:
        sql = f"replace({sql}, '{placeholder}', r'{regex}')"
    return f"concat('(?s)^(?>.*?', {sql}, ')')"


def search_regex(column_name: str) -> Column:
    """Translate the search text in the given column to a regular expression."""
    return expr(search_regex_sql(f"`{column_name}`"))


def search_pattern(column_name: str) -> Column:
    """Truncate the search text in the given column to ``PATTERN_LENGTH`` and lower-case it."""
    return expr(_pattern_sql(f"`{column_name}`"))


def longest_literal(pattern: Column) -> Column:
    """Return the longest wildcard-free substring of a pattern. Every matching title contains it."""
    literals = split(pattern, r"\[[^\]]*\]?|[%_]")
    by_length = transform(
        literals, lambda text: struct(length(text), text.alias("text"))
    )
    return array_max(by_length)["text"]
