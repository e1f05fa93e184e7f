"""Migrate accounts from unsalted to salted password hashes when their plaintext password is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from duedesk.functions.credentials import as_hex, salted_hash, unsalted_hash
from duedesk.functions.text import folded
from duedesk.operators.joins import join_summary
from duedesk.plans.changes.registration import with_hashed_password
from duedesk.schemas import APPLICATIONS, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

# (member_id, application_id) for each rehashed account and the application that supplied its password.
REHASHED = "rehashed_members"


def rehash_unsalted_accounts(members: DataFrame, applications: DataFrame) -> DataFrame:
    """Return unsalted accounts whose username and password match an application, with a new salt and hash.

    An unsalted hash depends only on the password, so it can be part of the join key. This avoids
    join fan-out across accounts that share a username.
    """
    credential_columns = folded("username").alias("login"), unsalted_hash(
        "password"
    ).alias("password_hash")
    submitted_credentials = applications.groupBy(*credential_columns).agg(
        F.min("application_id").alias("application_id"),
        F.min("password").alias("password"),
    )
    verified = join_summary(
        members.withColumn("login", folded("username")),
        submitted_credentials,
        ["login", "password_hash"],
        "inner",
    )
    unsalted = verified.filter(
        ~salted_hash("password", "salt").eqNullSafe(col("password_hash"))
    )
    return with_hashed_password(unsalted).select(*members.columns, "application_id")


def rehash_unsalted_credentials(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert a new salt and salted hash for each unsalted account whose password is verified."""
    store = Store(spark, data_dir, store_dir)
    # Salt generation is non-deterministic, so materialise the result before reusing it.
    rehashed_accounts = materialise(
        rehash_unsalted_accounts(*store.read_all(MEMBERS, APPLICATIONS))
    )
    store.upsert(MEMBERS, rehashed_accounts, "member_id")
    store.append(REHASHED, rehashed_accounts.select("member_id", "application_id"))
    store.publish()
    return (
        store.read(MEMBERS)
        .join(store.read(REHASHED), "member_id", "left")
        .select(
            "member_id",
            isnotnull("application_id").alias("rehashed"),
            "application_id",
            "salt",
            as_hex("password_hash").alias("password_hash"),
        )
    )
