"""Test password hashing against hashlib. All passwords are synthetic test data."""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duedesk.plain_sql import load_plain_sql
from duedesk.plans.audits.credentials import verify_credentials
from duedesk.plans.changes.registration import (
    hash_credentials,
    register_members,
    with_hashed_password,
)
from duedesk.schemas import APPLICATIONS
from duedesk.sources.scratch import clear_scratch
from duedesk.streaming.desk_calls import stream_member_registrations
from duedesk.streaming.runner import TriggerConfig
from tests.awkward import make_edge_case_tables
from tests.rows import application
from tests.support import (
    append_feed_file,
    make_dataframe,
    sort_rows,
    split_into_batches,
    query,
    rows_of,
    write_export,
)


@pytest.fixture(params=["small_export", "awkward_export"])
def export(request):
    return request.getfixturevalue(request.param)


def salted_hash(password, salt):
    if password is None or salt is None:
        return None
    return hashlib.sha512((password + salt.upper()).encode("utf-16-le")).hexdigest()


def unsalted_hash(password):
    return None if password is None else hashlib.sha512(password.encode()).hexdigest()


def load_passwords(export):
    return dict(
        query(export, "SELECT application_id, password FROM member_applications")
    )


def expected_registrations(export):
    """Yield the expected (application_id, outcome, member_id, last_name, email_address, salt, password_hash) rows."""
    passwords = load_passwords(export)
    for *fields, salt in query(export, load_plain_sql("application_outcomes")):
        is_accepted = fields[1] == "accepted"
        truncated = (
            passwords[fields[0]].encode("utf-16-le")[:100].decode("utf-16-le", "ignore")
            if is_accepted
            else None
        )
        yield (*fields, salt, salted_hash(truncated, salt))


def test_registration_returns_expected_outcomes_and_hashes(spark, export):
    expected = sort_rows((*row[:5], row[6]) for row in expected_registrations(export))
    assert rows_of(register_members(spark, export)) == expected


def test_streaming_registration_matches_batch(spark, tmp_path):
    tables = make_edge_case_tables(seed=4)
    export = write_export(tmp_path / "export", tables, live=[APPLICATIONS])
    first_batch, *remaining_batches = split_into_batches(tables[APPLICATIONS], 3)
    for batches in ([first_batch], remaining_batches):
        for batch in batches:
            append_feed_file(export, APPLICATIONS, batch)
        result_df = stream_member_registrations(
            spark, export, str(tmp_path / "store"), TriggerConfig(files_per_batch=1)
        )
    accepted = (row for row in expected_registrations(export) if row[1] == "accepted")
    assert rows_of(result_df) == sort_rows(
        (row[0], row[2], *row[4:]) for row in accepted
    )


def test_each_password_is_hashed_with_unique_salt(spark, export):
    result_df = hash_credentials(spark, export)
    rows = rows_of(result_df)
    passwords = load_passwords(export)
    assert rows == rows_of(result_df.repartition(3))
    assert [row[0] for row in rows] == sorted(passwords) and len(
        {row[1] for row in rows}
    ) == len(rows)
    for application_id, salt, *hashes in rows:
        assert re.fullmatch("[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}", salt)
        assert hashes == [
            salted_hash(passwords[application_id], salt),
            unsalted_hash(passwords[application_id]),
        ]


def test_legacy_scheme_stores_salt_but_hashes_without_it(spark):
    row = with_hashed_password(
        make_dataframe(spark, "password string", [("example",)]), salted=False
    ).first()
    assert row.asDict().keys() == {
        "salt",
        "password_hash",
    } and row.password_hash.hex() == unsalted_hash("example")


def test_verification_identifies_matching_hash_scheme(spark, export):
    sql = """SELECT DISTINCT application_id, member_id, password, m.salt, lower(hex(password_hash))
               FROM member_applications a
               JOIN members m ON lower(rtrim(a.username, ' ')) = lower(rtrim(m.username, ' '))"""
    expected = [
        (
            *keys,
            {
                unsalted_hash(password): "unsalted",
                salted_hash(password, salt): "salted",
            }.get(stored_hash, "no_match"),
        )
        for *keys, password, salt, stored_hash in query(export, sql)
    ]
    assert rows_of(verify_credentials(spark, export)) == sort_rows(expected)


def test_plaintext_passwords_are_never_persisted(spark, tmp_path):
    secret = "made-up-secret"
    applications = [
        application(1, password=secret),
        application(2, password=secret, city=None),
    ]
    export = write_export(tmp_path / "export", {APPLICATIONS: applications})
    clear_scratch(spark)
    for job in (register_members, hash_credentials, stream_member_registrations):
        job(spark, export)
    written_files = list(
        Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*.parquet")
    )
    assert written_files and not any(
        secret in str(pq.read_table(path).to_pylist()) for path in written_files
    )
