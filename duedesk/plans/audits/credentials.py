"""Audits of stored credentials. Results never contain a password or a hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from duedesk.functions.credentials import salted_hash, unsalted_hash
from duedesk.functions.text import folded
from duedesk.operators.joins import join_summary
from duedesk.schemas import APPLICATIONS, MEMBERS
from duedesk.sources.tables import read_table, read_tables


def check_passwords(
    attempts: DataFrame, members: DataFrame, attempt_id: str
) -> DataFrame:
    """Return (attempt_id, member_id, scheme) for each attempt and each account with a matching ``username``."""
    accounts = members.select(
        folded("username").alias("username"), "member_id", "password_hash", "salt"
    )
    scheme = (
        when(col("password_hash") == salted_hash("password", "salt"), "salted")
        .when(col("password_hash") == unsalted_hash("password"), "unsalted")
        .otherwise("no_match")
    )
    joined = attempts.select(
        attempt_id, folded("username").alias("username"), "password"
    ).join(accounts, "username")
    return joined.select(attempt_id, "member_id", scheme.alias("scheme"))


def find_unsalted_accounts(members: DataFrame) -> DataFrame:
    """Return accounts with no salt or with a duplicate password hash, which salting would have prevented."""
    duplicate_hashes = (
        members.groupBy("password_hash")
        .agg(count("*").alias("accounts"), F.min("member_id").alias("first_member_id"))
        .filter(col("accounts") > 1)
    )
    return (
        join_summary(members, duplicate_hashes, "password_hash")
        .filter(isnull("salt") | isnotnull("accounts"))
        .select(
            "member_id",
            isnull("salt").alias("salt_missing"),
            coalesce("accounts", lit(1)).alias("accounts_with_hash"),
            coalesce("first_member_id", "member_id").alias("first_member_id"),
        )
    )


def verify_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify applicants who already have an account by checking their password under both hashing schemes."""
    applications, members = read_tables(spark, data_dir, APPLICATIONS, MEMBERS)
    attempts = applications.select("application_id", "username", "password").distinct()
    return check_passwords(attempts, members, "application_id")


def shared_password_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with unsalted password hashes so that their passwords can be reset."""
    return find_unsalted_accounts(read_table(spark, data_dir, MEMBERS))
