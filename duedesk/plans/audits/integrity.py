"""The six constraint audits for the stored tables and the pending change feed records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from duedesk.operators import constraints
from duedesk.operators.joins import union_all
from duedesk.plans.changes.deletions import get_delete_events
from duedesk.schemas import (
    APPLICATIONS,
    ARCHIVE,
    CATALOGUE,
    CHANGE_FEEDS,
    CHECKOUTS,
    FINES,
    INTAKE,
    LOANS,
    MEMBER_CHANGES,
    MEMBERS,
    POSTINGS,
    STORED_TABLES,
    Table,
)
from duedesk.session import map_concurrently
from duedesk.sources.store import Store
from duedesk.sources.tables import read_tables

Frames = Mapping[Table, DataFrame]

SUMMARY = "integrity_summary"


@dataclass(frozen=True)
class Audit:
    """A constraint check run on each table in ``audited``. It may also read the tables in ``consulted``."""

    name: str
    find: Callable[[Frames, Table], DataFrame]
    audited: tuple[Table, ...]
    consulted: tuple[Table, ...] = ()

    def findings(self, frames: Frames) -> DataFrame:
        """Return the findings for all audited tables. The first column holds the table name."""
        spark = frames[self.audited[0]].sparkSession
        return union_all(
            map_concurrently(
                spark, lambda table: self.find(frames, table), self.audited
            )
        )

    def run(self, spark: SparkSession, data_dir: str) -> DataFrame:
        tables = (*self.audited, *self.consulted)
        return self.findings(dict(zip(tables, read_tables(spark, data_dir, *tables))))


def _deduplicate_deliveries(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate redelivered change feed records. Doing so after a check shuffles only its findings, not the feed."""
    return df.distinct() if table in CHANGE_FEEDS else df


def _check_not_null(frames: Frames, table: Table) -> DataFrame:
    return _deduplicate_deliveries(constraints.find_nulls(frames[table], table), table)


def _check_lengths(frames: Frames, table: Table) -> DataFrame:
    return _deduplicate_deliveries(
        constraints.find_overlong(frames[table], table), table
    )


def _check_primary_key(frames: Frames, table: Table) -> DataFrame:
    return constraints.find_invalid_keys(frames[table], table)


def _check_unique_email(frames: Frames, table: Table) -> DataFrame:
    if table is MEMBERS:
        pending = (
            frames[APPLICATIONS].select("application_id", "email_address").distinct()
        )
    else:
        to_delete = (
            get_delete_events(frames[MEMBER_CHANGES]).select("member_id").distinct()
        )
        pending = frames[MEMBERS].join(to_delete, "member_id", "left_semi")
    emails = union_all(
        [
            frames[table].select("email_address"),
            pending.select("email_address", lit(1).alias("new")),
        ]
    )
    duplicates = constraints.find_duplicate_emails(
        emails, count("new").alias("pending_rows")
    )
    return duplicates.select(lit(table.name).alias("target_table"), "*")


def _check_email_format(frames: Frames, table: Table) -> DataFrame:
    return _deduplicate_deliveries(
        constraints.find_malformed_emails(frames[table], table), table
    )


def _check_foreign_keys(frames: Frames, table: Table) -> DataFrame:
    # Deduplicate first here: a later distinct would reuse the joins' partitioning and disable skew join handling.
    df = _deduplicate_deliveries(frames[table].select(table.key, *table.parents), table)
    return union_all(
        constraints.find_orphans(df, table, column, frames[parent])
        for column, parent in table.parents.items()
    )


NOT_NULL = Audit(
    "check_not_null", _check_not_null, (APPLICATIONS, INTAKE, CHECKOUTS, POSTINGS)
)
LENGTHS = Audit(
    "check_lengths", _check_lengths, (APPLICATIONS, MEMBER_CHANGES, INTAKE, POSTINGS)
)
PRIMARY_KEY = Audit(
    "check_primary_key", _check_primary_key, (*STORED_TABLES, *CHANGE_FEEDS)
)
UNIQUE_EMAIL = Audit(
    "check_unique_email",
    _check_unique_email,
    (MEMBERS, ARCHIVE),
    (APPLICATIONS, MEMBER_CHANGES),
)
EMAIL_FORMAT = Audit(
    "check_email_format", _check_email_format, (MEMBERS, ARCHIVE, APPLICATIONS)
)
FOREIGN_KEYS = Audit(
    "check_foreign_keys",
    _check_foreign_keys,
    (LOANS, CHECKOUTS, FINES, POSTINGS),
    (MEMBERS, CATALOGUE),
)
AUDITS = (NOT_NULL, LENGTHS, PRIMARY_KEY, UNIQUE_EMAIL, EMAIL_FORMAT, FOREIGN_KEYS)


def summarise(spark: SparkSession, findings: Mapping[Audit, DataFrame]) -> DataFrame:
    """Return one summary row per audit and audited table, including those with no findings."""
    audit_table_pairs = [
        struct(lit(audit.name).alias("audit_name"), lit(table.name).alias("table_name"))
        for audit in findings
        for table in audit.audited
    ]
    tagged_findings = (
        df.select(
            lit(audit.name).alias("audit_name"),
            df[0].alias("table_name"),
            lit(1).alias("found"),
        )
        for audit, df in findings.items()
    )
    return (
        union_all(
            [
                spark.range(1, numPartitions=1).select(
                    inline(array(*audit_table_pairs))
                ),
                *tagged_findings,
            ]
        )
        .groupBy("audit_name", "table_name")
        .agg(count("found").alias("findings"), (count("found") == 0).alias("passed"))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of pending records."""
    return NOT_NULL.run(spark, data_dir)


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's declared length in pending records."""
    return LENGTHS.run(spark, data_dir)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the stored tables and the change feeds."""
    return PRIMARY_KEY.run(spark, data_dir)


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that would be duplicated among members, or in the archive, after applying all pending changes."""
    return UNIQUE_EMAIL.run(spark, data_dir)


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that don't match the format x@y.z."""
    return EMAIL_FORMAT.run(spark, data_dir)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned records, stored or pending: loans with no member or item, and fines with no loan."""
    return FOREIGN_KEYS.run(spark, data_dir)


def integrity_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run all six constraint audits and report, per audit and table, whether the data is safe to load.

    Publishes ``<audit>_findings`` for each audit, then ``integrity_summary``. Audited tables are not modified.
    """
    store = Store(spark, data_dir, store_dir)
    tables = (*STORED_TABLES, *CHANGE_FEEDS)
    frames = dict(zip(tables, store.read_all(*tables)))
    for audit in AUDITS:
        store.replace(f"{audit.name}_findings", audit.findings(frames))
    store.publish()
    store.replace(
        SUMMARY,
        summarise(
            spark, {audit: store.read(f"{audit.name}_findings") for audit in AUDITS}
        ),
    )
    store.publish()
    return store.read(SUMMARY)
