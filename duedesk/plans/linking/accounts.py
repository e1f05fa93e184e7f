"""Deterministic linkage of accounts by exact matches on normalised fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, struct, to_json

from duedesk.functions.text import folded, phone_key
from duedesk.operators.components import group_linked_rows
from duedesk.operators.joins import salted_join
from duedesk.schemas import ARCHIVE, MEMBERS
from duedesk.sources.tables import read_table, read_tables


def _identity_key() -> Column:
    return struct(
        folded("first_name").alias("first"),
        folded("last_name").alias("last"),
        "date_of_birth",
    )


def group_linked_accounts(members: DataFrame) -> DataFrame:
    """Return every member with the id (lowest member id) and size of their group of linked accounts."""
    grouped = group_linked_rows(
        members, "member_id", [to_json(_identity_key()), phone_key("telephone_number")]
    )
    groups = grouped.groupBy("root").agg(
        F.min("member_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(grouped, groups, "root", "group_size", "member_id").drop("root")


def match_archive_to_members(archive: DataFrame, members: DataFrame) -> DataFrame:
    """Match archive rows to members with the same email, or the same name and birth date."""

    def select_match_keys(
        df: DataFrame, prefix: str, *columns: Column | str
    ) -> DataFrame:
        email = folded("email_address").alias(f"{prefix}_email")
        identity = _identity_key().alias(f"{prefix}_identity")
        return df.select(*columns, email, identity)

    archived = select_match_keys(
        archive, "old", col("member_id").alias("archive_id"), "membership_end_date"
    )
    current = select_match_keys(members, "new", "member_id", "membership_start_date")
    equal_emails = col("old_email") == col("new_email")
    same_email = coalesce(equal_emails, lit(False))
    same_person = col("old_identity") == col("new_identity")
    # Union two disjoint equi-joins. A single join on "email or identity" would be a nested loop join.
    pairs = archived.join(current, equal_emails).unionByName(
        archived.join(current, same_person & ~same_email)
    )
    return pairs.select(
        "archive_id",
        "member_id",
        same_email.alias("same_email"),
        same_person.alias("same_person"),
        datediff("membership_start_date", "membership_end_date").alias("days_away"),
    )


def linked_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by person or household, linking them transitively by phone number or identity."""
    return group_linked_accounts(read_table(spark, data_dir, MEMBERS))


def rejoined_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link archived members to their new accounts, since the archive doesn't retain the original key."""
    return match_archive_to_members(*read_tables(spark, data_dir, ARCHIVE, MEMBERS))
