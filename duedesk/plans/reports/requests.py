"""Batch lookups of members, items and loans, driven by the requests table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from duedesk.functions.columns import zero_if_null
from duedesk.functions.credentials import as_hex
from duedesk.functions.text import folded
from duedesk.operators.joins import join_summary, semi_join_by_key
from duedesk.schemas import CATALOGUE, DATE, LOANS, MEMBERS, REQUESTS
from duedesk.sources.tables import read_table, read_tables


def filter_requests_by_kind(requests: DataFrame, kind: str, column: str) -> DataFrame:
    """Return the distinct (request_id, ``column``) rows for requests of the given kind."""
    return (
        requests.filter(col("request_kind") == kind)
        .select("request_id", column)
        .distinct()
    )


def filter_members_by_name(
    members: DataFrame, first_name: str | None = None, last_name: str | None = None
) -> DataFrame:
    """Return members matching either the first name or the last name, ignoring case and trailing spaces."""
    return members.filter(
        (folded("first_name") == folded(lit(first_name)))
        | (folded("last_name") == folded(lit(last_name)))
    )


def get_requested_members(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Return members whose first or last name matches a request, with their ``request_count``."""
    enriched = members
    for name_col in ("first_name", "last_name"):
        counts_by_name = (
            filter_requests_by_kind(requests, name_col, "search_text")
            .groupBy(folded("search_text").alias("_name"))
            .agg(count("*").alias(f"{name_col}_requests"))
        )
        enriched = join_summary(
            enriched.withColumn("_name", folded(name_col)), counts_by_name, "_name"
        )
    enriched = enriched.withColumns(
        zero_if_null("first_name_requests", "last_name_requests")
    )
    request_count = col("first_name_requests") + col("last_name_requests")
    return enriched.filter(request_count > 0).select(
        *members.columns, request_count.alias("request_count")
    )


def count_loans_on(loans: DataFrame, on_date: date | None) -> DataFrame:
    """Return one row with the ``total_loans`` made on ``on_date``. The count is 0 for a null date."""
    return loans.filter(col("loan_date") == lit(on_date).cast(DATE)).agg(
        count("*").alias("total_loans")
    )


def with_loan_counts(dates: DataFrame, loans: DataFrame) -> DataFrame:
    """Add the ``total_loans`` made on each row's ``on_date``, using a single scan of the loans."""
    per_day = loans.groupBy(col("loan_date").alias("on_date")).agg(
        count("*").alias("total_loans")
    )
    dates_with_counts = join_summary(dates, per_day, "on_date").withColumns(
        zero_if_null("total_loans")
    )
    return dates_with_counts.select(*dates.columns, "total_loans")


def find_members(
    spark: SparkSession,
    data_dir: str,
    first_name: str | None = None,
    last_name: str | None = None,
) -> DataFrame:
    """Find members matching any first or last name in the requests table.

    If ``first_name`` or ``last_name`` is given, search by those arguments instead.
    """
    if first_name is None and last_name is None:
        matches = get_requested_members(
            *read_tables(spark, data_dir, MEMBERS, REQUESTS)
        )
    else:
        matches = filter_members_by_name(
            read_table(spark, data_dir, MEMBERS), first_name, last_name
        )
    return matches.withColumn("password_hash", as_hex("password_hash"))


def item_lookup(
    spark: SparkSession, data_dir: str, item_id: int | None = None
) -> DataFrame:
    """Return the catalogue row, including status, for each requested item, or only for ``item_id`` if given."""
    if item_id is not None:
        return read_table(spark, data_dir, CATALOGUE).filter(col("item_id") == item_id)
    requests, catalogue = read_tables(spark, data_dir, REQUESTS, CATALOGUE)
    matches = filter_requests_by_kind(requests, "item", "item_id").join(
        catalogue, "item_id"
    )
    return matches.select("request_id", *CATALOGUE.columns)


def item_loans(
    spark: SparkSession, data_dir: str, item_id: int | None = None
) -> DataFrame:
    """List all open and returned loans for the requested items, or only for ``item_id`` if given."""
    if item_id is not None:
        return read_table(spark, data_dir, LOANS).filter(col("item_id") == item_id)
    requests, loans = read_tables(spark, data_dir, REQUESTS, LOANS)
    return semi_join_by_key(
        loans, requests.filter(col("request_kind") == "item"), "item_id"
    )


def loan_count_on_date(
    spark: SparkSession, data_dir: str, on_date: date | None = date(2023, 3, 27)
) -> DataFrame:
    """Count the loans made on the given date."""
    return count_loans_on(read_table(spark, data_dir, LOANS), on_date)


def loan_counts_for_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans made on each date in the requests table."""
    requests, loans = read_tables(spark, data_dir, REQUESTS, LOANS)
    return with_loan_counts(filter_requests_by_kind(requests, "date", "on_date"), loans)
