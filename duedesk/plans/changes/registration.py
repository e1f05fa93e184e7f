"""Register applicants as members. Plaintext passwords are hashed before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, upper, when

from duedesk.functions.credentials import (
    as_hex,
    generate_salt,
    salted_hash,
    unsalted_hash,
)
from duedesk.functions.text import folded, malformed_email
from duedesk.operators.constraints import truncate_to_widths, has_missing_required
from duedesk.operators.ranking import resolve_unique_claims
from duedesk.plans.changes.deletions import archive_members, cascade_archived_members
from duedesk.plans.changes.ledger import (
    ACCEPTED,
    OutcomeLog,
    append_accepted,
    is_accepted,
)
from duedesk.schemas import APPLICATIONS, MEMBER_CHANGES, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

REGISTRATION_LOG = OutcomeLog("registration", "application_id")

_NON_CREDENTIAL_COLUMNS = [
    name for name in APPLICATIONS.columns if name not in ("password", "salt")
]


def with_hashed_password(df: DataFrame, salted: bool = True) -> DataFrame:
    """Replace ``password`` with a new ``salt`` and a ``password_hash``.

    ``salted=False`` selects the legacy scheme, which stores a salt but doesn't use it. Salt generation
    is non-deterministic, so write the result once and read it back.
    """
    digest = salted_hash("password", "salt") if salted else unsalted_hash("password")
    return (
        df.withColumn("salt", generate_salt())
        .withColumn("password_hash", digest)
        .drop("password")
    )


def validate_applications(applications: DataFrame, members: DataFrame) -> DataFrame:
    """Truncate each application to its column widths, hash its password and add its ``outcome``.

    Only the first valid application for an email is accepted, and only if no member already uses it.
    The uniqueness check treats a null email like any other value.
    """
    reject_reason = when(has_missing_required(APPLICATIONS), "missing").when(
        malformed_email("email_address"), "bad_email"
    )
    checked = truncate_to_widths(applications, APPLICATIONS).withColumn(
        "flaw", reject_reason
    )
    accepted = resolve_unique_claims(
        checked.filter(isnull("flaw")),
        members,
        folded("email_address"),
        "application_id",
    )
    return checked.join(
        accepted.withColumn("won", lit(ACCEPTED)), "application_id", "left"
    ).select(
        *_NON_CREDENTIAL_COLUMNS,
        coalesce("flaw", "won", lit("email_taken")).alias("outcome"),
        when(isnotnull("won"), upper("salt")).alias("salt"),
        when(isnotnull("won"), salted_hash("password", "salt")).alias("password_hash"),
    )


def register_applicants(store: Store, applications: DataFrame) -> None:
    """Append accepted applicants to the members table, the only table that receives their credentials."""
    new_events = REGISTRATION_LOG.new_calls(store, applications)
    if new_events is None:
        return
    validated = materialise(validate_applications(new_events, store.read(MEMBERS)))
    keyed = append_accepted(store, MEMBERS, validated, "application_id")
    REGISTRATION_LOG.record(
        store,
        keyed.select(
            "application_id", "outcome", "member_id", "last_name", "email_address"
        ),
    )
    REGISTRATION_LOG.refuse(
        store, validated.filter(~is_accepted()), _NON_CREDENTIAL_COLUMNS
    )


def get_registered_credentials(store: Store) -> DataFrame:
    """Return accepted applications with the corresponding member's salt and hex-encoded password hash."""
    credentials = store.read(MEMBERS).select(
        "member_id", "salt", as_hex("password_hash").alias("password_hash")
    )
    return (
        store.read(REGISTRATION_LOG.outcomes)
        .filter(is_accepted())
        .join(credentials, "member_id", "left")
    )


def register_members(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register applicants as members, with validation, new keys and salted password hashes."""
    store = Store(spark, data_dir, store_dir)
    register_applicants(store, store.read(APPLICATIONS))
    store.publish()
    rejected = store.read(REGISTRATION_LOG.outcomes).filter(~is_accepted())
    return rejected.unionByName(
        get_registered_credentials(store).drop("salt"), allowMissingColumns=True
    )


def register_after_delete(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply deletions, then register applicants in a separate run without reusing deleted members' keys.

    Deletions cascade to loans and fines, and a deleted member's email becomes available again.
    """
    deletion_store = Store(spark, data_dir, store_dir)
    archive_members(deletion_store, deletion_store.read(MEMBER_CHANGES))
    cascade_archived_members(deletion_store)
    deletion_store.publish()

    registration_store = Store(spark, data_dir, deletion_store.store_dir)
    register_applicants(registration_store, registration_store.read(APPLICATIONS))
    registration_store.publish()
    return registration_store.read(REGISTRATION_LOG.outcomes).select(
        "application_id", "outcome", "member_id"
    )


def hash_credentials(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace the applications' plaintext passwords with new salts and SHA-512 digests.

    Publishes ``hashed_applications``. The result also includes the legacy unsalted digest, which is not
    stored because that would defeat the purpose of salting.
    """
    store = Store(spark, data_dir, store_dir)
    applications = store.read(APPLICATIONS).dropDuplicates(["application_id"])
    store.replace("hashed_applications", with_hashed_password(applications))
    store.publish()
    salted = store.read("hashed_applications").select(
        "application_id", "salt", as_hex("password_hash").alias("salted_hash")
    )
    unsalted = applications.select(
        "application_id", as_hex(unsalted_hash("password")).alias("unsalted_hash")
    )
    return salted.join(unsalted, "application_id")
