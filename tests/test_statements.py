"""Test direct inserts, conditional deletes, migration, billing and rehashing. All people and passwords are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from duedesk.jobs import JOBS
from duedesk.plans.changes import inserts
from duedesk.schemas import (
    APPLICATIONS,
    ARCHIVE,
    CATALOGUE,
    DATE,
    DIRECT_INSERTS,
    FINES,
    INT,
    LOAN_INSERTS,
    LOANS,
    MEMBERS,
    PERSON_INSERTS,
    STORED_TABLES,
)
from duedesk.sources import store as store_module
from duedesk.sources.store import Store
from tests.rows import application, archived_member, fine, insert, item, loan, member
from tests.support import sort_rows, rows_of, write_export


def read(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def email_of(row):
    return row["email_address"] and row["email_address"].rstrip(" ").lower()


def is_convertible(text, data_type):
    if data_type == INT:
        return re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
    try:
        return re.fullmatch(
            " *[0-9]{4}-[0-9]{2}-[0-9]{2} *", text
        ) and date.fromisoformat(text.strip(" "))
    except ValueError:
        return False


def first_rule_violation(row, table):
    """Return the first row-level validation rule the row violates, or None."""
    values = [(field, row.get(field.name)) for field in table.fields[1:]]
    string_values = [
        (field, value) for field, value in values if isinstance(value, str)
    ]
    email = row.get("email_address")
    violations = {
        "missing": any(field.required and value is None for field, value in values),
        "bad_value": any(
            field.type in (INT, DATE) and not is_convertible(text, field.type)
            for field, text in string_values
        ),
        "too_long": any(
            field.width and len(text.encode("utf-16-le")) > 2 * field.width
            for field, text in string_values
        ),
        "bad_email": email is not None
        and not re.fullmatch(r".+@.+\..+", email, re.DOTALL),
    }
    return next(filter(violations.get, violations), None)


def inserted_one_by_one(data_dir):
    person_inserts, *other_batches = (read(data_dir, table) for table in DIRECT_INSERTS)
    batches = [
        [row for row in person_inserts if row["to_archive"] == to_archive]
        for to_archive in (False, True)
    ] + other_batches
    keys = {
        table: {row[table.key] for row in read(data_dir, table)}
        for table in STORED_TABLES
    }
    for table, batch in zip((MEMBERS, ARCHIVE, CATALOGUE, LOANS, FINES), batches):
        has_emails = "email_address" in table.columns
        email_counts = Counter(
            map(email_of, read(data_dir, table)) if has_emails else ()
        )
        for _, rows in groupby(
            sorted(batch, key=itemgetter("statement_id", "insert_id")),
            itemgetter("statement_id"),
        ):
            rows = list(rows)
            combined_counts = email_counts + Counter(
                map(email_of, rows) if has_emails else ()
            )
            violations = [
                first_rule_violation(row, table)
                or (
                    "email_taken"
                    if has_emails and combined_counts[email_of(row)] > 1
                    else None
                )
                or (
                    "unknown_parent"
                    if any(
                        row[key] not in keys[parent]
                        for key, parent in table.parents.items()
                    )
                    else None
                )
                for row in rows
            ]
            for row, violation in zip(rows, violations):
                new_key = None if any(violations) else max(keys[table], default=0) + 1
                if new_key:
                    keys[table].add(new_key)
                    email_counts = combined_counts
                yield table.name, row["insert_id"], row[
                    "statement_id"
                ], violation, not any(violations), new_key


def migrated_one_by_one(data_dir):
    new_keys = {table: {} for table in STORED_TABLES}
    for table in STORED_TABLES:
        seen_emails = set()
        for row in sorted(read(data_dir, table), key=itemgetter(table.key)):
            parent_keys = {
                key: new_keys[parent].get(row[key])
                for key, parent in table.parents.items()
            }
            outcome = first_rule_violation(row, table) or (
                "no_parent" if None in parent_keys.values() else "loaded"
            )
            if outcome == "loaded" and "email_address" in row:
                outcome = "email_taken" if email_of(row) in seen_emails else outcome
                seen_emails.add(email_of(row))
            if outcome == "loaded":
                new_keys[table][row[table.key]] = len(new_keys[table]) + 1
            foreign_keys = map(
                (parent_keys if outcome == "loaded" else {}).get,
                ("member_id", "item_id", "loan_id"),
            )
            yield table.name, row[table.key], outcome, new_keys[table].get(
                row[table.key]
            ), *foreign_keys


@pytest.mark.parametrize("export", ["medium_export", "awkward_export"])
@pytest.mark.parametrize(
    ("job", "replay"),
    [("insert_all", inserted_one_by_one), ("migrate_database", migrated_one_by_one)],
)
def test_job_matches_sequential_replay_and_is_idempotent(
    spark, request, tmp_path, export, job, replay
):
    data_dir = request.getfixturevalue(export)
    expected = sort_rows(replay(data_dir))
    for _ in range(2):
        assert rows_of(JOBS[job](spark, data_dir, str(tmp_path))) == expected
        assert Store(spark, data_dir, str(tmp_path)).version == 1


@pytest.mark.parametrize("local_claims", [0, inserts.MAX_LOCAL_CLAIMS])
def test_rejected_statement_releases_emails_and_inserts_no_rows(
    spark, tmp_path, monkeypatch, local_claims
):
    monkeypatch.setattr(inserts, "MAX_LOCAL_CLAIMS", local_claims)
    # Each statement shares one email with the next, so every other statement is accepted.
    person_inserts = [
        insert(
            insert_id,
            insert_id // 2,
            member(10 + (insert_id + 1) // 2),
            to_archive=False,
        )
        for insert_id in range(10)
    ]
    loan_inserts = [
        insert(1, 1, loan(0, 7, 1)),
        insert(2, 2, loan(0, 1, 1)),
        insert(3, 2, loan(0, 8, 1)),
    ]
    tables = {
        MEMBERS: [member(1)],
        CATALOGUE: [item(1)],
        PERSON_INSERTS: person_inserts,
        LOAN_INSERTS: loan_inserts,
    }
    export = write_export(tmp_path, tables)
    store_dir = str(tmp_path / "store")
    JOBS["insert_all"](spark, export, store_dir)
    store = Store(spark, export, store_dir)
    expected_usernames = ["user1", *(f"user{key}" for key in range(10, 16))]
    assert rows_of(store.read(MEMBERS), "member_id", "username") == list(
        enumerate(expected_usernames, 1)
    )
    assert rows_of(store.read(LOANS), "loan_id", "member_id", "overdue_days") == [
        (1, 7, 65)
    ]
    rejected_df = store.read(inserts.get_insert_log(LOANS).refusals)
    assert rows_of(rejected_df, "insert_id", "reason") == [
        (2, "statement_refused"),
        (3, "unknown_parent"),
    ]


def test_migration_remaps_foreign_keys_and_requires_empty_store(spark, tmp_path):
    tables = {
        MEMBERS: [member(50), member(60, email_address="none"), member(70)],
        CATALOGUE: [item(8)],
        LOANS: [loan(11, 60, 8), loan(12, 70, 8)],
        FINES: [fine(5, 11, "1"), fine(6, 12, "2")],
    }
    export = write_export(tmp_path, tables)
    JOBS["migrate_database"](spark, export, str(tmp_path / "new"))
    store = Store(spark, export, str(tmp_path / "new"))
    joined_df = (
        store.read(FINES)
        .join(store.read(LOANS), "loan_id")
        .join(store.read(MEMBERS), "member_id")
    )
    key_columns = "fine_id", "loan_id", "item_id", "member_id"
    assert rows_of(joined_df, *key_columns, "fine_owed", "username") == [
        (1, 1, 1, 2, 2, "user70")
    ]
    assert [store.last_key(table) for table in STORED_TABLES] == [2, 1, 1, 1, 0]
    JOBS["assess_loans"](spark, export, str(tmp_path / "used"))
    with pytest.raises(ValueError, match="already holds"):
        JOBS["migrate_database"](spark, export, str(tmp_path / "used"))


def test_delete_rolls_back_on_conflict_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    tables = {
        MEMBERS: map(member, (1, 2, 3, 4)),
        ARCHIVE: [archived_member(9, email_address="M3@example.org ")],
        LOANS: [loan(1, 1, 1), loan(2, 2, 1)],
        FINES: [fine(1, 1, "5"), fine(2, 1, "1"), fine(3, 2, "1")],
    }
    export = write_export(tmp_path, tables)
    store_dir = str(tmp_path / "store")
    conditions = [
        "member_id = 1",
        "member_id <= 3",
        "member_id > 2 AND NOT email_archived",
    ]
    original_commit = store_module.commit_manifest

    def commit_and_interrupt(*args):
        original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_module, "commit_manifest", commit_and_interrupt)
        JOBS["delete_members_where"](spark, export, store_dir, conditions)
    assert rows_of(
        JOBS["delete_members_where"](spark, export, store_dir, conditions)
    ) == [
        (1, 1, "deleted", 1, 2, 10),
        (2, 2, "rolled_back", 0, 0, None),
        (2, 3, "archive_conflict", 0, 0, None),
        (3, 4, "deleted", 0, 0, 11),
    ]
    store = Store(spark, export, store_dir)
    remaining_keys = [
        [key for (key,) in rows_of(store.read(table), table.key)]
        for table in (MEMBERS, LOANS, FINES, ARCHIVE)
    ]
    assert (
        remaining_keys == [[2, 3], [2], [3], [9, 10, 11]]
        and store.last_key(MEMBERS) == 4
    )


def test_billing_is_incremental_and_idempotent(spark, tmp_path):
    loans = [
        loan(1, 1, 1, due="2023-04-01"),
        loan(2, 1, 1, back="2023-02-02"),
        loan(3, 1, 1, due="2023-04-11"),
    ]
    export = write_export(
        tmp_path, {LOANS: loans, FINES: [fine(7, 1, "0.25", "0.25"), fine(8, 2, "9")]}
    )
    first_date = date(2023, 4, 5)
    last_date = date(2023, 4, 12)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert rows_of(
            JOBS["bill_overdue_fines"](
                spark, export, store_dir, [first_date, last_date]
            )
        ) == [
            (9, first_date, 1, Decimal("0.15")),
            (10, last_date, 1, Decimal("0.70")),
            (11, last_date, 3, Decimal("0.10")),
        ]
    store = Store(spark, export, store_dir)
    assert rows_of(store.read(LOANS), "loan_id", "overdue_days") == [
        (1, 11),
        (2, 3),
        (3, 1),
    ]
    assert rows_of(store.read(FINES))[-1] == (
        11,
        3,
        Decimal("0.10"),
        None,
        Decimal("0.10"),
        None,
        None,
    )


def test_rehash_updates_only_verified_accounts_and_is_idempotent(spark, tmp_path):
    unsalted_hash = hashlib.sha512(b"example").digest()
    members = [member(key, password_hash=unsalted_hash, salt=None) for key in (1, 2, 3)]
    attempts = [application(5, username="USER1 "), application(6, username="user1")]
    attempts.append(application(7, username="user2", password="wrong"))
    export = write_export(tmp_path, {MEMBERS: members, APPLICATIONS: 2 * attempts})
    store_dir = str(tmp_path / "store")
    (*leading_fields, salt, digest), *other_rows = rows = rows_of(
        JOBS["rehash_unsalted_credentials"](spark, export, store_dir)
    )
    assert leading_fields == [1, True, 5] and re.fullmatch(
        "[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}", salt
    )
    assert digest == hashlib.sha512(f"example{salt}".encode("utf-16-le")).hexdigest()
    assert other_rows == [
        (key, False, None, None, unsalted_hash.hex()) for key in (2, 3)
    ]
    assert (
        rows_of(JOBS["rehash_unsalted_credentials"](spark, export, store_dir)) == rows
    )
    schemes = rows_of(JOBS["verify_credentials"](spark, store_dir))
    assert schemes == [(5, 1, "salted"), (6, 1, "salted"), (7, 2, "no_match")]
