"""Row factories for each table and feed, with valid defaults that tests override as needed.

All names, addresses, passwords and salts are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

SALT = "00000000-0000-4000-8000-00000000ABCD"
CALL_TIME = datetime(2023, 3, 1, 10)


def day(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def _parse_decimal(text: str | None) -> Decimal | None:
    return Decimal(text) if text else None


def _person_fields(tag: str) -> dict:
    return {
        "first_name": f"First{tag}",
        "last_name": f"Last{tag}",
        "address_line1": f"{tag} Sample Road",
        "postcode": "ZZ1 1ZZ",
        "city": "Sampleton",
        "date_of_birth": date(1990, 1, 1),
        "email_address": f"{tag}@example.org",
    }


def _call_fields(key_column: str, call_id: int) -> dict:
    return {key_column: call_id, "entered_at": CALL_TIME, "received_at": CALL_TIME}


def member(member_id: int, **values: object) -> dict:
    account = {"username": f"user{member_id}", "password_hash": bytes(64), "salt": SALT}
    membership = {"membership_start_date": date(2017, 1, 1)}
    return {
        "member_id": member_id,
        **_person_fields(f"m{member_id}"),
        **account,
        **membership,
        **values,
    }


def archived_member(archive_id: int, **values: object) -> dict:
    return {"member_id": archive_id, **_person_fields(f"x{archive_id}"), **values}


def item(item_id: int, **values: object) -> dict:
    return {
        "item_id": item_id,
        "item_title": f"Title {item_id}",
        "item_type": "Book",
        "author": "A. Writer",
        "year_of_publication": 2000,
        "added_date": date(2010, 1, 1),
        "current_status": "Available",
        **values,
    }


def _loan_fields(
    member_id: int, item_id: int, loan_date: str, due: str, back: str | None
) -> dict:
    dates = {
        "loan_date": day(loan_date),
        "due_date": day(due),
        "return_date": day(back),
    }
    return {"member_id": member_id, "item_id": item_id, **dates}


def loan(
    loan_id: int,
    member_id: int,
    item_id: int,
    loan_date: str = "2023-01-02",
    due: str = "2023-01-30",
    back: str | None = None,
) -> dict:
    return {
        "loan_id": loan_id,
        **_loan_fields(member_id, item_id, loan_date, due, back),
    }


def fine(
    fine_id: int, loan_id: int, owed: str, repaid: str | None = None, **values: object
) -> dict:
    amounts = {
        "fine_owed": _parse_decimal(owed),
        "amount_repaid": _parse_decimal(repaid),
    }
    return {"fine_id": fine_id, "loan_id": loan_id, **amounts, **values}


def application(application_id: int, **values: object) -> dict:
    return {
        **_call_fields("application_id", application_id),
        **_person_fields(f"n{application_id}"),
        "username": f"new{application_id}",
        "password": "example",
        "salt": SALT,
        "membership_start_date": date(2023, 3, 1),
        **values,
    }


def update(
    change_id: int, member_id: int, last_name: str | None, phone: str | None = None
) -> dict:
    details = {"last_name": last_name, "telephone_number": phone}
    return {
        **_call_fields("change_id", change_id),
        "change_kind": "update",
        "member_id": member_id,
        **details,
    }


def member_deletion(change_id: int, member_id: int) -> dict:
    return {
        **_call_fields("change_id", change_id),
        "change_kind": "delete",
        "member_id": member_id,
    }


def intake(intake_id: int, item_id: int | None = None, **values: object) -> dict:
    raw_fields = {name: str(value) for name, value in item(intake_id).items()}
    return {
        **_call_fields("intake_id", intake_id),
        **raw_fields,
        "item_id": item_id,
        **values,
    }


def checkout(checkout_id: int, member_id: int, item_id: int, **values: object) -> dict:
    loan_fields = _loan_fields(member_id, item_id, "2023-03-01", "2023-03-29", None)
    return {**_call_fields("checkout_id", checkout_id), **loan_fields, **values}


def item_return(
    return_id: int, item_id: int, back: str | None, **values: object
) -> dict:
    return {
        **_call_fields("return_id", return_id),
        "item_id": item_id,
        "return_date": day(back),
        **values,
    }


def fine_posting(
    posting_id: int,
    loan_id: int,
    owed: str | None,
    repaid: str | None = None,
    **values: object,
) -> dict:
    amounts = {
        "fine_owed": _parse_decimal(owed),
        "amount_repaid": _parse_decimal(repaid),
    }
    return {
        **_call_fields("posting_id", posting_id),
        "loan_id": loan_id,
        **amounts,
        **values,
    }


def insert(insert_id: int, statement_id: int, row: dict, **values: object) -> dict:
    """Build a direct-insert row. For person rows (``to_archive`` is given), dates are converted to strings."""
    date_strings = {
        name: str(value)
        for name, value in row.items()
        if isinstance(value, date) and "to_archive" in values
    }
    return {
        "insert_id": insert_id,
        "statement_id": statement_id,
        **row,
        **date_strings,
        **values,
    }
