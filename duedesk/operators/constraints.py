"""Check a table's declared constraints, as row predicates and as violation reports.

Each ``find_*`` function works on any table or feed, and returns no rows if the constraint holds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from duedesk.functions.columns import any_of
from duedesk.functions.conversion import try_parse_text
from duedesk.functions.text import (
    truncate_to_width,
    folded,
    malformed_email,
    utf16_length,
    wider_than,
)
from duedesk.schemas import KEY, TEXT, Table
from duedesk.sources.scratch import materialise

# Keys are compared in 64-bit bitmap pages. Spark sizes tasks by compressed bytes, and dense
# key-only rows compress so well that a single task would receive many millions of them.
_PAGE_BITS = 6


def has_missing_required(table: Table) -> Column:
    """Return a predicate that is true if any required column is null."""
    return any_of(isnull(name) for name in table.required)


def exceeds_width(table: Table) -> Column:
    """Return a predicate that is true if any string column exceeds its declared width."""
    return any_of(wider_than(name, width) for name, width in table.widths.items())


def truncate_to_widths(df: DataFrame, table: Table) -> DataFrame:
    """Truncate each string column to its declared width, as the desk's entry forms do."""
    return df.withColumns(
        {name: truncate_to_width(name, width) for name, width in table.widths.items()}
    )


def convert_text(raw_df: DataFrame, table: Table) -> DataFrame:
    """Add ``typed``, a struct of the table's columns cast to their declared types, and ``failed_columns``.

    ``failed_columns`` is a comma-separated list of columns whose non-null value fails to convert, or null
    if there are none. The raw columns are preserved so that a rejected row can show the original input.
    """
    typed_columns, failures = [], []
    for field in table.fields:
        if field.name not in raw_df.columns:
            continue
        if raw_df.schema[field.name].dataType == TEXT and field.type != TEXT:
            value = try_parse_text(field.name, field.type)
        else:
            value = col(field.name).try_cast(field.type)
        typed_columns.append(value.alias(field.name))
        if raw_df.schema[field.name].dataType != field.type:
            failures.append(when(isnotnull(field.name) & value.isNull(), field.name))
    failed_columns = nullif(concat_ws(",", *failures), lit(""))
    return raw_df.withColumns(
        {"typed": struct(*typed_columns), "failed_columns": failed_columns}
    )


def _row_identifier_columns(table: Table) -> list[Column]:
    return [lit(table.name).alias("table_name"), col(table.key).alias("row_key")]


def _explode_findings(
    df: DataFrame, table: Table, findings: Iterable[Column]
) -> DataFrame:
    """Explode the finding structs into one row each, dropping the nulls from checks that passed."""
    exploded = df.select(*_row_identifier_columns(table), inline(array(*findings)))
    return exploded.filter(isnotnull("column_name"))


def _bitmap_page(key: str) -> Column:
    """Return an integer key's bitmap page index. Each page covers 64 consecutive values."""
    return shiftright(col(key).cast(KEY), _PAGE_BITS)


def _bitmap_mask(key: str) -> Column:
    """Return the bit mask for an integer key within its bitmap page."""
    return call_function(
        "shiftleft", lit(1).cast(KEY), pmod(key, lit(2**_PAGE_BITS)).cast("int")
    )


def _find_missing_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``column`` that are missing from ``parent_df``, materialised."""
    page = _bitmap_page(column)
    mask = _bitmap_mask(column)
    zero = lit(0).cast(KEY)
    key_masks = (
        df.select(page, mask, zero)
        .union(parent_df.select(page, zero, mask))
        .toDF("page", "wanted", "held")
    )
    missing_bits = bit_or("wanted").bitwiseAND(bitwise_not(bit_or("held")))
    return materialise(
        key_masks.groupBy("page")
        .agg(missing_bits.alias("missing"))
        .filter(col("missing") != 0)
        .withColumn("position", explode(sequence(lit(0), lit(2**_PAGE_BITS - 1))))
        .filter(bit_get("missing", "position") == 1)
        .select((shiftleft("page", _PAGE_BITS) + col("position")).alias(column))
    )


def find_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Return (table_name, row_key, column_name) for each null in a required column."""
    findings = (
        when(isnull(name), struct(lit(name).alias("column_name")))
        for name in table.required
    )
    return _explode_findings(df.filter(has_missing_required(table)), table, findings)


def find_overlong(df: DataFrame, table: Table) -> DataFrame:
    """Return (table_name, row_key, column_name, text_length, declared_width) for each string that is too long."""
    findings = (
        when(
            wider_than(name, width),
            struct(
                lit(name).alias("column_name"),
                utf16_length(name).alias("text_length"),
                lit(width).alias("declared_width"),
            ),
        )
        for name, width in table.widths.items()
    )
    return _explode_findings(df.filter(exceeds_width(table)), table, findings)


def find_invalid_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return (table_name, row_key, row_count) for each duplicate or null primary key."""
    keys = df.select(table.key, _bitmap_page(table.key).alias("page"))
    # Only pages with more rows than distinct keys need a per-key count.
    pages = keys.groupBy("page").agg(
        (count("*") > bit_count(bit_or(_bitmap_mask(table.key)))).alias("repeats")
    )
    candidates = keys.join(materialise(pages.filter("repeats")), "page", "left_semi")
    counts = (
        candidates.union(keys.filter(isnull(table.key)))
        .groupBy(table.key)
        .agg(count("*").alias("row_count"))
    )
    return counts.filter((col("row_count") > 1) | isnull(table.key)).select(
        *_row_identifier_columns(table), "row_count"
    )


def find_duplicate_emails(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return (email_key, row_count, *aggregates) for each duplicate email. Multiple nulls count as duplicates."""
    by_email = df.groupBy(folded("email_address").alias("email_key"))
    return by_email.agg(count("*").alias("row_count"), *aggregates).filter(
        col("row_count") > 1
    )


def find_malformed_emails(df: DataFrame, table: Table) -> DataFrame:
    """Return (table_name, row_key, email_address) for each non-null email that doesn't match the format x@y.z."""
    return df.filter(malformed_email("email_address")).select(
        *_row_identifier_columns(table), "email_address"
    )


def find_orphans(
    df: DataFrame, table: Table, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return (table_name, column_name, row_key, missing_key) for each non-null foreign key with no parent row."""
    table_name, row_key = _row_identifier_columns(table)
    orphans = df.join(_find_missing_keys(df, column, parent_df), column, "left_semi")
    return orphans.select(
        table_name,
        lit(column).alias("column_name"),
        row_key,
        col(column).alias("missing_key"),
    )
