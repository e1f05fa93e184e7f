"""Bulk-delete the members matching a condition in a single atomic statement."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from duedesk.functions.columns import zero_if_null
from duedesk.functions.fines import balance, is_open, money_sum
from duedesk.functions.text import folded
from duedesk.operators.joins import join_summary, union_all
from duedesk.plans.changes.deletions import (
    PERSONAL_COLUMNS,
    append_to_archive,
    remove_loans_and_fines,
)
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import ARCHIVE, FINES, KEY, LOANS, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store
from duedesk.sources.tables import read_tables

# One row per ``delete_members_where`` statement and matched member, tagged with its ``script`` ID.
STATEMENT_OUTCOMES = "delete_statement_outcomes"

# Accounts with a given last name, then all ended memberships, then ended memberships whose email can be archived.
PURGE_CONDITIONS = (
    "lower(rtrim(last_name)) = 'quonorva'",
    "membership_end_date < today",
    "membership_end_date < today AND email_address IS NOT NULL AND NOT email_archived",
)


class DeleteRejectedError(RuntimeError):
    """Raised when any member cannot be deleted, which aborts the entire delete."""


def membership_ended(policy: Policy) -> Column:
    """Return a predicate for memberships that ended before today. A null end date does not match."""
    return col("membership_end_date") < policy.today


def with_archive_conflicts(candidates: DataFrame, archive: DataFrame) -> DataFrame:
    """Return (member_id, blocks_delete), flagging emails that are already archived or shared by another candidate."""
    email = folded("email_address").alias("email")
    unique_emails = (
        union_all([candidates.select(email, "member_id"), archive.select(email)])
        .groupBy("email")
        .agg(count("*").alias("holders"), F.min("member_id").alias("member_id"))
        .filter(col("holders") == 1)
    )
    joined = candidates.select("member_id").join(unique_emails, "member_id", "left")
    return joined.select("member_id", isnull("holders").alias("blocks_delete"))


def compute_purge_impact(
    candidates: DataFrame, loans: DataFrame, fines: DataFrame, archive: DataFrame
) -> DataFrame:
    """Summarise, per candidate, what a cascading delete would remove and whether the member would block it."""
    debt = when(balance() > 0, balance())
    fines_per_loan = fines.groupBy("loan_id").agg(
        count("*").alias("fines"), F.sum(debt).alias("debt")
    )
    impact = (
        loans.join(candidates, "member_id", "left_semi")
        .join(fines_per_loan, "loan_id", "left")
        .groupBy("member_id")
        .agg(
            count("*").alias("loans_lost"),
            count_if(is_open()).alias("open_loans_lost"),
            F.sum("fines").alias("fines_lost"),
            money_sum("debt").alias("debt_lost"),
        )
    )
    metric_columns = ["loans_lost", "open_loans_lost", "fines_lost", "debt_lost"]
    return (
        with_archive_conflicts(candidates, archive)
        .join(impact, "member_id", "left")
        .withColumns(zero_if_null(*metric_columns))
        .select("member_id", *metric_columns, "blocks_delete")
    )


def archive_and_delete_members(
    store: Store, candidates: DataFrame, cascade: bool
) -> DataFrame:
    """Archive and delete the given rows of the members table; return (member_id, archive_id).

    Example: ``archive_and_delete_members(store, store.read(MEMBERS).where(condition), cascade=True)``.
    Raises DeleteRejectedError and stages nothing if the archive would contain a duplicate email or if,
    without ``cascade``, any member has a loan. Archive keys are assigned in ``member_id`` order.
    """
    candidates = materialise(candidates.select("member_id", *PERSONAL_COLUMNS))
    member_keys = candidates.select("member_id")
    if (
        conflict := with_archive_conflicts(candidates, store.read(ARCHIVE))
        .filter("blocks_delete")
        .first()
    ):
        raise DeleteRejectedError(
            f"the archive would hold the email of member {conflict.member_id} twice"
        )
    if cascade:
        remove_loans_and_fines(store, member_keys)
    elif loan := store.read(LOANS).join(member_keys, "member_id", "left_semi").first():
        raise DeleteRejectedError(f"member {loan.member_id} has loan {loan.loan_id}")
    store.remove(MEMBERS, member_keys)
    return append_to_archive(store, candidates, "member_id").select(
        "member_id", "archive_id"
    )


def filter_members(
    members: DataFrame, archive: DataFrame, condition: Column | str, policy: Policy
) -> DataFrame:
    """Filter members by ``condition``, which may reference member columns, ``today`` and ``email_archived``."""
    archived_emails = archive.select(
        folded("email_address").alias("_email"), lit(True).alias("_archived")
    ).distinct()
    joined = join_summary(
        members.withColumn("_email", folded("email_address")), archived_emails, "_email"
    )
    enriched = joined.withColumns(
        {"today": lit(policy.today), "email_archived": isnotnull("_archived")}
    )
    return enriched.filter(condition).select(members.columns)


def delete_where(
    store: Store, condition: Column | str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stage a cascading delete of the members matched by ``filter_members``, regardless of open loans or debt.

    Returns (member_id, outcome, loans_removed, fines_removed, archive_id) per matched member. Either all
    are 'deleted', or those that can't be archived get 'archive_conflict' and the rest are 'rolled_back'.
    """
    members, archive = store.read_all(MEMBERS, ARCHIVE)
    candidates = materialise(
        filter_members(members, archive, condition, policy).select(
            "member_id", *PERSONAL_COLUMNS
        )
    )
    validated = materialise(with_archive_conflicts(candidates, archive))
    tables_by_metric = {"loans_removed": LOANS, "fines_removed": FINES}
    (is_blocked,) = validated.agg(bool_or("blocks_delete")).first()
    # Null means that no members matched.
    if is_blocked is not False:
        outcome = (
            when(col("blocks_delete"), "archive_conflict")
            .otherwise("rolled_back")
            .alias("outcome")
        )
        zero_counts = (lit(0).cast(KEY).alias(name) for name in tables_by_metric)
        return validated.select(
            "member_id", outcome, *zero_counts, lit(None).cast(KEY).alias("archive_id")
        )

    removal_counts = (
        remove_loans_and_fines(store, candidates.select("member_id"))
        .groupBy("member_id")
        .agg(
            lit("deleted").alias("outcome"),
            *(
                count_if(col("table_name") == table.name).alias(name)
                for name, table in tables_by_metric.items()
            ),
        )
    )
    store.remove(MEMBERS, candidates.select("member_id"))
    return removal_counts.join(
        append_to_archive(store, candidates, "member_id").select(
            "member_id", "archive_id"
        ),
        "member_id",
    )


def delete_members_where(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    conditions: Sequence[str] = PURGE_CONDITIONS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """For each SQL condition in order, atomically delete the matching members with their loans and fines.

    Each statement is published separately. A rerun with the same conditions on the same day resumes
    after the last published statement.
    """
    if not conditions:
        raise ValueError("give at least one condition")
    store = Store(spark, data_dir, store_dir)
    script_id = sha256(repr((policy.today, *conditions)).encode()).hexdigest()[:16]
    checkpoint_key = f"delete_script_{script_id}"
    for statement_number in range(
        store.progress.get(checkpoint_key, 0) + 1, len(conditions) + 1
    ):
        outcomes = delete_where(store, conditions[statement_number - 1], policy)
        statement_columns = lit(script_id).alias("script"), lit(statement_number).alias(
            "statement_number"
        )
        store.append(STATEMENT_OUTCOMES, outcomes.select(*statement_columns, "*"))
        store.progress[checkpoint_key] = statement_number
        store.publish()
    return (
        store.read(STATEMENT_OUTCOMES).filter(col("script") == script_id).drop("script")
    )


def purge_impact_report(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Dry-run a delete statement, reporting what the cascade would remove and which members would block it.

    ``condition`` selects the members, as a Column or SQL expression. It defaults to all ended memberships.
    """
    members, loans, fines, archive = read_tables(
        spark, data_dir, MEMBERS, LOANS, FINES, ARCHIVE
    )
    candidates = members.filter(
        membership_ended(policy) if condition is None else condition
    )
    return compute_purge_impact(candidates, loans, fines, archive)


def purge_settled_memberships(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    condition: Column | str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Delete ended memberships with no open loans and no debt in a single cascading statement.

    Members with an archive email conflict are skipped. ``condition`` overrides the ended-membership filter.
    """
    store = Store(spark, data_dir, store_dir)
    members, loans, fines, archive = store.read_all(MEMBERS, LOANS, FINES, ARCHIVE)
    candidates = members.filter(
        membership_ended(policy) if condition is None else condition
    )
    is_deletable = (
        (col("open_loans_lost") == 0) & (col("debt_lost") == 0) & ~col("blocks_delete")
    )
    settled = materialise(
        compute_purge_impact(candidates, loans, fines, archive).filter(is_deletable)
    )
    deleted = archive_and_delete_members(
        store, members.join(settled, "member_id", "left_semi"), cascade=True
    )
    store.publish()
    return deleted.join(
        settled.select("member_id", "loans_lost", "fines_lost"), "member_id"
    )
