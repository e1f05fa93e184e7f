"""Insert rows directly into any stored table using atomic statements.

Used for a library's initial load. Unlike desk requests, rows are neither truncated nor rejected
individually: a constraint violation in one row rejects the entire statement.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from duedesk.functions.columns import any_of
from duedesk.functions.fines import balance, overdue_columns
from duedesk.functions.text import folded, malformed_email
from duedesk.operators.constraints import convert_text, exceeds_width
from duedesk.operators.identity import assign_keys
from duedesk.operators.joins import (
    join_summary,
    join_lookups,
    semi_join_by_key,
    union_all,
)
from duedesk.plans.changes.ledger import OutcomeLog
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import (
    ARCHIVE,
    CATALOGUE,
    DIRECT_INSERTS,
    FINES,
    KEY,
    LOANS,
    MEMBERS,
    STORED_TABLES,
    Table,
)
from duedesk.session import map_concurrently
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

# Maximum number of conflicting (statement, email) claims to collect and resolve sequentially on the driver.
MAX_LOCAL_CLAIMS = 50_000

_VIOLATION_MESSAGES = {
    "missing": "a required value is missing",
    "bad_value": "a value doesn't convert",
    "too_long": "a text is too long",
    "bad_email": "an email is malformed",
    "email_taken": "an email is taken",
    "unknown_parent": "a key is not in its parent table",
}


class InsertRejectedError(ValueError):
    """Raised when a row violates a constraint, in which case no rows are inserted."""


def get_insert_log(table: Table) -> OutcomeLog:
    return OutcomeLog(f"{table.name}_insert", "insert_id")


def validate_statements(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Add each row's first violation (``fault``), its statement's ``accepted`` flag and a ``typed`` value struct.

    The input has a ``statement_id`` and the table's non-key columns, either typed or as strings. Omitted
    columns default to null. Each statement is validated against the table plus all earlier accepted statements.
    """
    fields = [field for field in table.fields[1:] if not field.derived]
    df = df.withColumns(
        {
            field.name: lit(None).cast(field.type)
            for field in fields
            if field.name not in df.columns
        }
    )
    validated = convert_text(df, Table(table.name, tuple(fields)))
    violation = (
        when(
            any_of(isnull(field.name) for field in fields if field.required), "missing"
        )
        .when(isnotnull("failed_columns"), "bad_value")
        .when(exceeds_width(table), "too_long")
    )
    if "email_address" in table.columns:
        violation = violation.when(malformed_email("email_address"), "bad_email")
    for column, parent in table.parents.items():
        lookup = store.read(parent).select(
            col(parent.key).alias(f"_{column}"), lit(True).alias(f"_has_{column}")
        )
        validated = join_lookups(
            validated.withColumn(f"_{column}", col("typed")[column]), lookup
        )
        violation = violation.when(isnull(f"_has_{column}"), "unknown_parent")
    validated = materialise(
        validated.select(*df.columns, "typed", violation.alias("fault"))
    )
    if "email_address" in table.columns:
        validated = materialise(_with_email_violations(validated, store.read(table)))
    statement_outcomes = validated.groupBy("statement_id").agg(
        (count("fault") == 0).alias("accepted")
    )
    return join_summary(validated, statement_outcomes, "statement_id")


def _with_email_violations(df: DataFrame, stored: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the joins null-safe.
    email = struct(folded("email_address").alias("key")).alias("_email")
    incoming = df.select("*", email)
    existing = (
        semi_join_by_key(stored.select(email), incoming, "_email")
        .distinct()
        .withColumn("_held", lit(True))
    )
    counts = count("*").alias("_rows"), count("fault").alias("_faults")
    claims = incoming.groupBy("statement_id", "_email").agg(*counts)
    claims = join_summary(claims, existing, "_email").withColumn(
        "_taken", isnotnull("_held") | (col("_rows") > 1)
    )
    claims = materialise(claims)

    rejected_ids = (
        claims.filter(col("_taken") | (col("_faults") > 0))
        .select("statement_id")
        .distinct()
    )
    candidates = join_summary(claims, rejected_ids, "statement_id", "left_anti").select(
        "statement_id", "_email"
    )
    owners = _resolve_email_conflicts(candidates).toDF("_owner", "_email")
    taken = join_summary(claims, owners, "_email").filter(
        col("_taken") | (col("_owner") < col("statement_id"))
    )
    violations = taken.select(
        "statement_id", "_email", lit("email_taken").alias("_fault")
    )
    validated = join_summary(incoming, violations, ["statement_id", "_email"])
    return validated.withColumn("fault", coalesce("fault", "_fault")).select(df.columns)


def _resolve_email_conflicts(claims: DataFrame) -> DataFrame:
    """Return the (statement_id, _email) claims of statements that share no email with an earlier accepted one.

    Rejecting a statement frees its other emails for later statements, so outcomes depend on each other
    transitively. Each iteration accepts the statements that are the earliest for all their emails and
    rejects those that conflict with them.
    """
    accepted = []
    while True:
        email_stats = claims.groupBy("_email").agg(
            F.min("statement_id").alias("first"), count("*").alias("rivals")
        )
        conflicts = materialise(
            join_summary(
                claims, email_stats.filter(col("rivals") > 1), "_email", "inner"
            )
        )
        if conflicts.count() <= MAX_LOCAL_CLAIMS:
            return union_all(
                [
                    *accepted,
                    claims.join(
                        _find_rejected_statements(conflicts),
                        "statement_id",
                        "left_anti",
                    ),
                ]
            )
        blocked_ids = (
            conflicts.filter(col("first") < col("statement_id"))
            .select("statement_id")
            .distinct()
        )
        accepted.append(
            materialise(join_summary(claims, blocked_ids, "statement_id", "left_anti"))
        )
        resolved_ids = (
            semi_join_by_key(claims, accepted[-1], "_email")
            .select("statement_id")
            .distinct()
        )
        claims = materialise(
            join_summary(claims, resolved_ids, "statement_id", "left_anti")
        )


def _find_rejected_statements(conflicts: DataFrame) -> DataFrame:
    taken_emails, rejected_ids = set(), []
    claims = sorted(
        conflicts.select("statement_id", "_email").collect(), key=itemgetter(0)
    )
    for statement_id, statement_claims in groupby(claims, itemgetter(0)):
        emails = {email for _, email in statement_claims}
        if emails & taken_emails:
            rejected_ids.append(statement_id)
        else:
            taken_emails |= emails
    rejected_array = from_json(lit(str(rejected_ids)), "array<bigint>")
    return conflicts.sparkSession.range(1).select(
        explode(rejected_array).alias("statement_id")
    )


def _append_accepted(
    store: Store, table: Table, df: DataFrame, order: Sequence[str], policy: Policy
) -> DataFrame:
    """Assign keys to the rows of accepted statements and stage them. Return all rows, with a null key if rejected."""
    derived = {
        LOANS: overdue_columns(policy),
        FINES: {"outstanding_balance": balance()},
    }.get(table, {})
    typed = df.select(
        "typed.*",
        "fault",
        "accepted",
        *(name for name in order if name not in table.columns),
    )
    keyed = assign_keys(
        typed.withColumns(derived),
        table.key,
        order,
        store.last_key(table),
        col("accepted"),
    )
    rows = materialise(keyed.rows)
    store.append(table, rows.filter("accepted"), keyed.last_key)
    return rows


def insert_statements(
    store: Store, table: Table, df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Stage the valid statements among unprocessed rows, assigning keys in (statement_id, insert_id) order."""
    insert_log = get_insert_log(table)
    if (requests := insert_log.new_calls(store, df)) is None:
        return
    validated = materialise(validate_statements(store, table, requests))
    keyed = _append_accepted(
        store, table, validated, ["statement_id", "insert_id"], policy
    )
    new_key = col(table.key).alias("new_key")
    insert_log.record(
        store, keyed.select("insert_id", "statement_id", "fault", "accepted", new_key)
    )
    rejected = validated.filter(~col("accepted")).withColumn(
        "outcome", coalesce("fault", lit("statement_refused"))
    )
    insert_log.refuse(
        store,
        rejected,
        [name for name in df.columns if name not in ("password_hash", "salt")],
    )


def insert_batch(
    store: Store,
    table: Table,
    batch: DataFrame,
    order: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Stage a batch as one statement and return its rows as they will be stored.

    Keys are assigned by sorting on the ``order`` columns. Raises ``InsertRejectedError`` without staging
    anything if a row violates a constraint.
    """
    validated = materialise(
        validate_statements(
            store, table, batch.withColumn("statement_id", lit(1).cast(KEY))
        )
    )
    if bad_row := validated.filter(isnotnull("fault")).select("fault", *order).first():
        raise InsertRejectedError(
            f"cannot insert into {table.name}, as {_VIOLATION_MESSAGES[bad_row.fault]}: {bad_row.asDict()}"
        )
    return _append_accepted(store, table, validated, order, policy).select(
        table.columns
    )


def insert_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the direct insert statements for all five tables; any constraint violation rejects its entire statement."""
    store = Store(spark, data_dir, store_dir)
    members, items, loans, fines = store.read_all(*DIRECT_INSERTS)
    archived = members.filter("to_archive").select(
        "insert_id", "statement_id", *ARCHIVE.columns[1:]
    )
    parents = {
        MEMBERS: members.filter(~col("to_archive")).drop("to_archive"),
        ARCHIVE: archived,
        CATALOGUE: items,
    }
    # Load parent tables first so that foreign keys can reference rows inserted by this run.
    for tables in (parents, {LOANS: loans}, {FINES: fines}):
        map_concurrently(
            spark,
            lambda target: insert_statements(store, *target, policy),
            tables.items(),
        )
    store.publish()
    return union_all(
        store.read(get_insert_log(table).outcomes).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STORED_TABLES
    )
