"""Archive and delete members, and cascade the deletes to loans and fines.

A deleted member is archived under a new key, without credentials. The archive also has a unique
constraint on email, so a delete is rejected if the member's email is already archived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from duedesk.functions.columns import zero_if_null
from duedesk.functions.text import folded
from duedesk.operators.identity import assign_keys
from duedesk.operators.joins import join_lookups, union_all
from duedesk.operators.ranking import resolve_unique_claims
from duedesk.plans.changes.ledger import OutcomeLog
from duedesk.schemas import ARCHIVE, FINES, KEY, LOANS, MEMBER_CHANGES, MEMBERS, Table
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

DELETION_LOG = OutcomeLog("member_deletion", "change_id")

# Audit table with (table_name, row_key, member_id) for every row removed by a cascading delete.
REMOVED_ROWS = "removed_rows"

PERSONAL_COLUMNS = ARCHIVE.columns[1:]

# Watermarks that track the last archive key processed by each type of removal.
_REMOVAL_WATERMARK = "members_removed_through"
_NO_LOANS_REMOVAL_WATERMARK = "members_without_loans_removed_through"
_CASCADE_WATERMARK = "members_cascaded_through"


def _is_deleted() -> Column:
    return col("outcome") == "deleted"


def get_delete_events(changes: DataFrame) -> DataFrame:
    """Return (change_id, member_id) for changes whose ``change_kind`` is exactly 'delete'."""
    return changes.filter(col("change_kind") == "delete").select(
        "change_id", "member_id"
    )


def validate_deletions(
    requests: DataFrame,
    members: DataFrame,
    archive: DataFrame,
    blocking_loans: DataFrame | None = None,
) -> DataFrame:
    """Add each delete request's ``outcome``, with the member's personal columns and ``loan_count``.

    Only the first request per member is evaluated; later ones are marked 'repeated'. Loans are counted,
    and block the delete, only if ``blocking_loans`` is given.
    """
    earliest = (
        requests.filter(isnotnull("member_id"))
        .groupBy("member_id")
        .agg(F.min("change_id").alias("change_id"))
    )
    enriched = join_lookups(
        earliest,
        members.select("member_id", *PERSONAL_COLUMNS, lit(True).alias("known")),
    )
    if blocking_loans is None:
        with_loan_counts = enriched.withColumn("loan_count", lit(None).cast(KEY))
    else:
        loan_counts = blocking_loans.groupBy("member_id").agg(
            count("*").alias("loan_count")
        )
        with_loan_counts = enriched.join(loan_counts, "member_id", "left").withColumns(
            zero_if_null("loan_count")
        )
    rejection_reason = when(isnull("known"), "unknown").when(
        col("loan_count") > 0, "has_loans"
    )
    checked = with_loan_counts.select(
        "change_id",
        "loan_count",
        *PERSONAL_COLUMNS,
        rejection_reason.alias("obstacle"),
        lit(True).alias("is_first"),
    )
    accepted = resolve_unique_claims(
        checked.filter(isnull("obstacle")),
        archive,
        folded("email_address"),
        "change_id",
    )
    outcome = (
        when(isnull("member_id"), "missing")
        .when(isnull("is_first"), "repeated")
        .otherwise(coalesce("obstacle", "won", lit("archive_conflict")))
    )
    return (
        requests.join(checked, "change_id", "left")
        .join(accepted.withColumn("won", lit("deleted")), "change_id", "left")
        .select(
            "member_id",
            "change_id",
            outcome.alias("outcome"),
            "loan_count",
            *PERSONAL_COLUMNS,
        )
    )


def append_to_archive(
    store: Store, members: DataFrame, order_by: str, condition: Column | None = None
) -> DataFrame:
    """Stage archive records, assigning keys in ``order_by`` order, and return the rows with their ``archive_id``."""
    keyed = assign_keys(
        members, "archive_id", [order_by], store.last_key(ARCHIVE), condition
    )
    archive_rows = keyed.rows.filter(isnotnull("archive_id")).withColumn(
        ARCHIVE.key, col("archive_id")
    )
    store.append(ARCHIVE, archive_rows, keyed.last_key)
    return keyed.rows


def archive_members(
    store: Store, changes: DataFrame, loans_block: bool = False
) -> None:
    """Validate delete requests and archive the members whose request is accepted."""
    requests = DELETION_LOG.new_calls(store, get_delete_events(changes))
    if requests is None:
        return
    tables = (
        store.read_all(MEMBERS, ARCHIVE, LOANS)
        if loans_block
        else store.read_all(MEMBERS, ARCHIVE)
    )
    validated = materialise(validate_deletions(requests, *tables))
    keyed = append_to_archive(store, validated, "change_id", _is_deleted())
    DELETION_LOG.record(
        store,
        keyed.select("member_id", "change_id", "outcome", "loan_count", "archive_id"),
    )
    DELETION_LOG.refuse(
        store, validated.filter(~_is_deleted()), ["change_id", "member_id"]
    )


def _consume_newly_archived(store: Store, watermark_name: str) -> DataFrame | None:
    """Return the outcomes of members archived since the watermark and advance it, or None if it is up to date."""
    watermark = store.progress.get(watermark_name)
    last_key = store.last_key(ARCHIVE)
    if watermark == last_key:
        return None
    store.progress[watermark_name] = last_key
    archived = store.read(DELETION_LOG.outcomes).filter(_is_deleted())
    return (
        archived
        if watermark is None
        else archived.filter(col("archive_id") > watermark)
    )


def remove_archived_members(store: Store) -> None:
    """Delete the members archived by ``archive_members`` from the members table."""
    if (archived := _consume_newly_archived(store, _REMOVAL_WATERMARK)) is not None:
        store.remove(MEMBERS, archived.select("member_id"))


def remove_archived_members_without_loans(store: Store) -> None:
    """Delete archived members whose recorded loan count is zero.

    Members that another job archived without counting their loans are left for a cascading delete.
    """
    if (
        archived := _consume_newly_archived(store, _NO_LOANS_REMOVAL_WATERMARK)
    ) is not None:
        store.remove(
            MEMBERS, archived.filter(col("loan_count") == 0).select("member_id")
        )


def remove_loans_and_fines(store: Store, member_keys: DataFrame) -> DataFrame:
    """Delete the members' loans and associated fines, including open loans and unpaid fines.

    Returns one row per member, loan and fine, and appends them to ``REMOVED_ROWS``. Item status is not updated.
    """

    def to_audit(table: Table, df: DataFrame) -> DataFrame:
        return df.select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            "member_id",
        )

    loans, fines = store.read_all(LOANS, FINES)
    member_loans = materialise(
        loans.select("loan_id", "member_id").join(member_keys, "member_id", "left_semi")
    )
    member_fines = fines.join(member_loans, "loan_id")
    removed = union_all(
        [
            to_audit(MEMBERS, member_keys),
            to_audit(LOANS, member_loans),
            to_audit(FINES, member_fines),
        ]
    )
    store.append(REMOVED_ROWS, removed)
    store.remove(LOANS, member_keys)
    store.remove(FINES, member_loans.select("loan_id"))
    return removed


def cascade_archived_members(store: Store) -> None:
    """Delete the members archived by ``archive_members``, along with their loans and fines."""
    remove_archived_members(store)
    if (archived := _consume_newly_archived(store, _CASCADE_WATERMARK)) is not None:
        remove_loans_and_fines(store, archived.select("member_id"))


def read_archive_with_change_ids(store: Store) -> DataFrame:
    """Return the archive, keyed by ``archive_id``, with each row's originating ``change_id``, if any."""
    deletions = (
        store.read(DELETION_LOG.outcomes)
        .filter(_is_deleted())
        .select("archive_id", "change_id")
    )
    archive = store.read(ARCHIVE).withColumnRenamed(ARCHIVE.key, "archive_id")
    return archive.join(deletions, "archive_id", "left").select(
        "archive_id", "change_id", *PERSONAL_COLUMNS
    )


def delete_members(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete members without cascading: reject deletes of members who have loans, and archive the rest."""
    store = Store(spark, data_dir, store_dir)
    archive_members(store, store.read(MEMBER_CHANGES), loans_block=True)
    remove_archived_members_without_loans(store)
    store.publish()
    return (
        store.read(DELETION_LOG.outcomes)
        .filter(~col("outcome").isin("missing", "repeated"))
        .drop("archive_id")
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete members along with their loans and associated fines, and list the removed rows."""
    store = Store(spark, data_dir, store_dir)
    archive_members(store, store.read(MEMBER_CHANGES))
    cascade_archived_members(store)
    store.publish()
    return store.read(REMOVED_ROWS)


def archive_deleted_members(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy each deleted member to the archive under a new key, without credentials.

    Only the archive is modified. Running ``cascade_delete`` on the same store later removes these members.
    """
    store = Store(spark, data_dir, store_dir)
    archive_members(store, store.read(MEMBER_CHANGES))
    store.publish()
    return read_archive_with_change_ids(store).select(
        col("archive_id").alias(ARCHIVE.key),
        *PERSONAL_COLUMNS,
        isnotnull("change_id").alias("is_new"),
    )
