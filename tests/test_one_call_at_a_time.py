"""The nightly batch run must store the same results as processing each feed record sequentially."""

from __future__ import annotations

import hashlib
import itertools
from datetime import date

import pytest

from duedesk import schemas
from duedesk.plans.changes.pending import apply_pending_changes
from duedesk.policy import DEFAULT_POLICY
from duedesk.schemas import ARCHIVE, CATALOGUE, FINES, LOANS, MEMBERS, STORED_TABLES
from duedesk.sources.store import Store
from tests.awkward import make_edge_case_tables
from tests.support import sort_rows, rows_of, write_export


def normalize_text(text):
    return text and text.rstrip(" ").lower()


def truncate_fields(record, feed):
    def truncate(text, width):
        return text and text.encode("utf-16-le")[: 2 * width].decode(
            "utf-16-le", "ignore"
        )

    return record | {
        name: truncate(record[name], width) for name, width in feed.widths.items()
    }


def has_required_fields(record, feed):
    return all(record[name] is not None for name in feed.required)


def is_valid_email(email):
    return email is None or any(
        email[i] == "@" and "." in email[i + 2 : -1] for i in range(1, len(email))
    )


def parse_date_strict(text):
    if text is not None and date.fromisoformat(
        text.strip(" ")
    ).isoformat() != text.strip(" "):
        raise ValueError(text)
    return text and date.fromisoformat(text.strip(" "))


def parse_year_strict(text):
    if set(text) - set("0123456789+- ") or not -(2**31) <= int(text) < 2**31:
        raise ValueError(text)
    return int(text)


class SequentialReferenceModel:
    def __init__(self, tables):
        self.rows = {
            table: [{name: row.get(name) for name in table.columns} for row in rows]
            for table, rows in tables.items()
        }
        self.keys = {
            table: itertools.count(1 + max(row[table.key] for row in tables[table]))
            for table in tables
        }

    def calls(self, feed):
        return [
            record
            for _, record in sorted(
                {record[feed.key]: record for record in self.rows[feed]}.items()
            )
        ]

    def having(self, table, column, value):
        return [row for row in self.rows[table] if row[column] == value]

    def has_email(self, table, email):
        return any(
            normalize_text(row["email_address"]) == normalize_text(email)
            for row in self.rows[table]
        )

    def insert(self, table, values):
        row = {name: values.get(name) for name in table.columns}
        self.rows[table].append(row | {table.key: next(self.keys[table])})

    def add_item(self, record):
        if (
            record["item_id"] is None
            and has_required_fields(record, schemas.INTAKE)
            and truncate_fields(record, schemas.INTAKE) == record
        ):
            try:
                dates = {
                    name: parse_date_strict(record[name])
                    for name in ("added_date", "lost_or_removed_date")
                }
                year = parse_year_strict(record["year_of_publication"])
            except ValueError:
                return
            self.insert(CATALOGUE, record | dates | {"year_of_publication": year})

    def register(self, record):
        record = truncate_fields(record, schemas.APPLICATIONS)
        email = record["email_address"]
        if (
            has_required_fields(record, schemas.APPLICATIONS)
            and is_valid_email(email)
            and not self.has_email(MEMBERS, email)
        ):
            digest = hashlib.sha512(
                (record["password"] + record["salt"].upper()).encode("utf-16-le")
            ).digest()
            self.insert(
                MEMBERS,
                record | {"salt": record["salt"].upper(), "password_hash": digest},
            )

    def update(self, record):
        record = truncate_fields(record, schemas.MEMBER_CHANGES)
        if record["change_kind"] == "update" and record["last_name"] is not None:
            for member in self.having(MEMBERS, "member_id", record["member_id"]):
                member.update(
                    last_name=record["last_name"],
                    telephone_number=record["telephone_number"],
                )

    def lend(self, record):
        parents_exist = all(
            self.having(parent, column, record[column])
            for column, parent in LOANS.parents.items()
        )
        if parents_exist and has_required_fields(record, schemas.CHECKOUTS):
            days = (
                (record["return_date"] or DEFAULT_POLICY.today) - record["due_date"]
            ).days
            overdue_fields = (
                {
                    "overdue_days": days,
                    "overdue_amount": days * DEFAULT_POLICY.daily_rate,
                }
                if days > 0
                else {}
            )
            self.insert(LOANS, record | overdue_fields)

    def post(self, record):
        is_valid = (
            has_required_fields(record, schemas.POSTINGS)
            and truncate_fields(record, schemas.POSTINGS) == record
        )
        if is_valid and self.having(LOANS, "loan_id", record["loan_id"]):
            repaid_at = (
                None if record["amount_repaid"] is None else DEFAULT_POLICY.clock
            )
            balance = record["fine_owed"] - (record["amount_repaid"] or 0)
            self.insert(
                FINES,
                record
                | {"outstanding_balance": balance, "date_of_repayment": repaid_at},
            )

    def take_back(self, record):
        new_date = record["return_date"]
        for loan in self.having(LOANS, "item_id", record["item_id"]):
            old_date, loan["return_date"] = loan["return_date"], new_date
            if (
                old_date
                and new_date
                and old_date != new_date
                and new_date > DEFAULT_POLICY.release_cutoff
            ):
                for item in self.having(CATALOGUE, "item_id", record["item_id"]):
                    if normalize_text(item["current_status"]) in ("on loan", "overdue"):
                        item["current_status"] = "Available"

    def delete(self, record):
        for member in self.having(MEMBERS, "member_id", record["member_id"]):
            if record["change_kind"] == "delete" and not self.has_email(
                ARCHIVE, member["email_address"]
            ):
                self.insert(ARCHIVE, member)
                self.rows[MEMBERS].remove(member)
                for loan in self.having(LOANS, "member_id", member["member_id"]):
                    self.rows[LOANS].remove(loan)
                    self.rows[FINES] = [
                        fine
                        for fine in self.rows[FINES]
                        if fine["loan_id"] != loan["loan_id"]
                    ]

    def work_through_the_feeds(self):
        for feed, handler in [
            (schemas.INTAKE, self.add_item),
            (schemas.APPLICATIONS, self.register),
            (schemas.MEMBER_CHANGES, self.update),
            (schemas.CHECKOUTS, self.lend),
            (schemas.POSTINGS, self.post),
            (schemas.RETURNS, self.take_back),
            (schemas.MEMBER_CHANGES, self.delete),
        ]:
            for record in self.calls(feed):
                handler(record)


@pytest.mark.parametrize("seed", [11, 12])
def test_stored_tables_match_sequential_reference_model(spark, tmp_path, seed):
    tables = make_edge_case_tables(seed)
    export = write_export(tmp_path / "export", tables)
    store_dir = str(tmp_path / "store")
    apply_pending_changes(spark, export, store_dir)
    reference = SequentialReferenceModel(tables)
    reference.work_through_the_feeds()
    store = Store(spark, export, store_dir)
    for table in STORED_TABLES:
        assert rows_of(store.read(table)) == sort_rows(
            tuple(row.values()) for row in reference.rows[table]
        )
        assert store.last_key(table) == next(reference.keys[table]) - 1
