"""Generate a small library dataset in which nearly every row is an edge case.

Values come from small pools, so ties, duplicates and collisions are common. Keys need 64 bits, a third
of the rows are skewed to one member and one item, and dates fall on the boundaries that the jobs use.
All text, including passwords and corrupted values, is synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from duedesk import schemas
from duedesk.schemas import Table
from tests.rows import SALT, insert

EMOJI = "\U0001f319"
BASE_KEY = 2**40

NAMES = ["Ash", "ASH ", " ash", "René", "René", "Ира", "ира", "", "O'Oak", "Elm"]
LONG_NAMES = ["x" * 49 + EMOJI, "x" * 48 + EMOJI, EMOJI * 26, "y" * 50 + " ", "é" * 50]
CITIES = ["Sampleton", "SAMPLETON ", " Sampleton", "Testbury", ""]
PHONES = [
    "0000000000",
    "none",
    "",
    "12-34",
    None,
    None,
    "555 0101 22",
    "(555) 010-122",
    "+555 0102 33",
]
PASSWORDS = ["example", "Example", "example ", "", "p" * 49 + EMOJI, "über" + EMOJI]
BAD_EMAILS = [
    "@b.c",
    "a@.c",
    "a@b.",
    "a@b",
    "",
    "a b@@c.d",
    "a\n@b\n.c",
    "e" * 97 + "@b.c",
]
WORDS = [
    "the",
    "The",
    "blue",
    "clue",
    "mill",
    "of",
    "café",
    "100%",
    "a_b",
    "[x]",
    "back\\slash",
    EMOJI,
    "bathe",
    "2",
]
TYPES = ["Book", "book ", "DVD", " DVD"]
STATUSES = [
    "Available",
    "available ",
    "On Loan",
    "ON LOAN ",
    "Overdue",
    " Overdue",
    "Lost",
    "lost",
    "Removed",
]
AUTHORS = [
    "A. One",
    "a. one , B. Two",
    "B. Two & b. two",
    " & ,",
    "Various",
    "É. Three&A. One ",
]
ISBNS = [
    None,
    None,
    None,
    "n/a",
    "123456789X",
    "1-2345 6789x",
    "1234-5678-9",
    "9876543210",
    "98765-43210",
]
YEARS = [
    "2001",
    "1999",
    "1999",
    " 2001 ",
    "+02001",
    "-5",
    "2147483648",
    "2001.0",
    "",
    "n/a",
    "2001\n",
    "٢٠",
]
DATES = ["2020-02-29"] * 6 + [
    " 0001-01-01 ",
    "9999-12-31",
    "2021-02-29",
    "0000-01-01",
    "2020-1-1",
    "2020-01-01T00",
    "",
]
METHODS = ["Cash", "cash ", "Card", None, "Voucher", EMOJI * 3, EMOJI * 3 + "x"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.1", "0.2", "0.5", "3.0001", "-0.4", "99999999999.9999")
]
SEARCHES = [
    *[
        "the ",
        "THE",
        "",
        " ",
        "_%_",
        "[bc]lue",
        "[^a-m]he",
        "[z-a]",
        "[",
        "[]",
        "[[]",
        "[_]",
        "100[%]",
        "\\",
        "m.ll",
    ],
    *["blue%mill", "caf_", "cafe", EMOJI, f"[{EMOJI}]", "f", "%" * 20 + "nothing", "]"],
]
BOUNDARY_DATES = [
    "2023-04-05",
    "2023-03-27",
    "2023-03-06",
    "2023-01-01",
    "2022-04-05",
    "2021-04-05",
]


class _RowFactory:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, count: int) -> int:
        """Return a foreign key into a table of ``count`` rows, skewed to the first row and sometimes orphaned."""
        return BASE_KEY + (
            0 if self.random.random() < 1 / 3 else self.random.randrange(count + 4)
        )

    def day(self) -> date:
        return date.fromisoformat(self.pick(BOUNDARY_DATES)) + timedelta(
            days=self.random.randint(-2, 2)
        )

    def sometimes(self, value: object) -> object:
        return value if self.random.random() < 0.6 else None

    def title(self) -> str:
        return " ".join(self.random.sample(WORDS, self.random.randint(0, 9)))

    def person(
        self, names: Sequence[str], edge_case_emails: Sequence[str] = ()
    ) -> dict:
        email = f"reader{self.random.randrange(70)}@example.org"
        return {
            "first_name": self.pick(names),
            "last_name": self.pick(names),
            "address_line1": self.pick(["1 Sample Road", "2 Test Lane"]),
            "address_line2": self.sometimes("Flat 1"),
            "postcode": "ZZ1 1ZZ",
            "city": self.pick(CITIES),
            "date_of_birth": self.pick([date(1990, 1, 1), date(1990, 1, 2)]),
            "email_address": self.pick(
                [email] * 12 + [email.upper() + " ", None, *edge_case_emails]
            ),
            "telephone_number": self.pick(PHONES),
            "username": self.pick(names),
            "salt": self.pick([SALT, SALT.lower()]),
            "membership_start_date": self.day(),
            "membership_end_date": self.sometimes(self.day()),
        }

    def member(self) -> dict:
        password = self.pick(PASSWORDS)
        hash_input = self.pick(
            [
                password.encode(),
                (password + SALT).encode("utf-16-le"),
                self.random.randbytes(8),
            ]
        )
        credentials = {"password_hash": hashlib.sha512(hash_input).digest()}
        return {
            **self.person(NAMES),
            **credentials,
            "salt": self.sometimes(SALT.lower()),
        }

    def item(self) -> dict:
        return {
            "item_title": self.title(),
            "item_type": self.pick(TYPES),
            "author": self.pick(AUTHORS),
            "year_of_publication": self.pick([1999, 2001]),
            "isbn": self.pick(ISBNS),
            "added_date": self.pick([self.day(), date(2020, 2, 29)]),
            "current_status": self.pick(STATUSES),
            "lost_or_removed_date": self.pick([None, self.day()]),
        }

    def loan(self) -> dict:
        loan_date = self.day()
        return {
            "member_id": self.pick([self.key(25), self.key(25), self.key(60)]),
            "item_id": self.pick([self.key(10), self.key(120)]),
            "loan_date": loan_date,
            "due_date": loan_date + timedelta(days=self.pick([-1, 0, 1, 4, 5, 14])),
            "return_date": self.sometimes(
                loan_date + timedelta(days=self.pick([-3, 0, 1, 2, 6, 400]))
            ),
        }

    def fine(self) -> dict:
        return {
            "loan_id": self.key(400),
            "fine_owed": self.pick(AMOUNTS),
            "amount_repaid": self.sometimes(self.pick(AMOUNTS)),
            "date_of_repayment": self.sometimes(
                datetime.fromisoformat(f"{self.day()} 23:59:59.999999")
            ),
            "repayment_method": self.pick(METHODS),
        }

    def application(self) -> dict:
        return {
            **self.person(NAMES + LONG_NAMES, BAD_EMAILS),
            "password": self.pick(PASSWORDS),
        }

    def change(self) -> dict:
        return {
            "change_kind": self.pick(
                ["update", "update", "update", "delete", "delete", "DELETE"]
            ),
            "member_id": self.key(60),
            "last_name": self.pick(["Ash", "Ash", "ash", *LONG_NAMES]),
            "telephone_number": self.pick([None, "1" * 19 + EMOJI, "1" * 19]),
        }

    def intake(self) -> dict:
        return {
            **self.item(),
            "item_id": self.sometimes(self.key(120)),
            "item_type": self.pick([*TYPES, *LONG_NAMES[:2]]),
            "year_of_publication": self.pick(YEARS),
            "added_date": self.pick(DATES),
            "lost_or_removed_date": self.pick([None, self.pick(DATES)]),
        }

    def item_return(self) -> dict:
        return {"item_id": self.key(120), "return_date": self.day()}

    def request(self) -> dict:
        kind = self.pick(
            [
                "title",
                "title",
                "title",
                "first_name",
                "last_name",
                "item",
                "date",
                "Title",
            ]
        )
        text = self.pick(SEARCHES if kind == "title" else NAMES)
        return {
            "request_kind": kind,
            "search_text": text,
            "item_id": self.key(120),
            "on_date": self.day(),
        }

    def stored(
        self, table: Table, count: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        rows = [{**make_row(), table.key: BASE_KEY + index} for index in range(count)]
        return self.random.sample(rows, count)

    def inserts(self, count: int, make_row: Callable[[], dict]) -> list[dict]:
        """Generate interleaved insert statements of about two rows each, some with nulls."""
        rows = (
            {
                name: value
                for name, value in make_row().items()
                if self.random.random() > 0.01
            }
            for _ in range(count)
        )
        return [
            insert(BASE_KEY + index, self.random.randrange(count // 2), row)
            for index, row in enumerate(rows)
        ]

    def person_inserts(self, count: int) -> list[dict]:
        rows = self.inserts(
            count,
            lambda: {
                **self.member(),
                **self.person(9 * NAMES + LONG_NAMES, BAD_EMAILS[:1]),
            },
        )
        return [
            insert(0, 0, row, to_archive=row["statement_id"] % 2 == 0) for row in rows
        ]

    def feed(
        self, table: Table, count: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        """Generate events in id order, some with nulls and some redelivered later as duplicates."""
        rows = []
        for index in range(count):
            values = {
                name: value
                for name, value in make_row().items()
                if self.random.random() > 0.03
            }
            # The base timestamp falls in the DST gap of the test session's time zone.
            entered_at = datetime(2023, 3, 12, 2) + timedelta(
                days=self.pick([-28, 0, 0, 1]),
                minutes=self.pick([0, 30, 45, 60, 90]),
                microseconds=self.pick([0, 0, 1]),
            )
            rows.append(
                {
                    **values,
                    table.key: BASE_KEY + 3 * index,
                    "entered_at": entered_at,
                    "received_at": entered_at,
                }
            )
            if self.random.random() < 0.1:
                rows.append(self.pick(rows))
        return rows


def make_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    factory = _RowFactory(seed)
    table_specs = {
        schemas.MEMBERS: (60, factory.member),
        schemas.CATALOGUE: (120, factory.item),
        schemas.LOANS: (400, factory.loan),
        schemas.FINES: (200, factory.fine),
        schemas.ARCHIVE: (20, lambda: factory.person(NAMES, BAD_EMAILS[:2])),
    }
    feed_specs = {
        schemas.APPLICATIONS: (120, factory.application),
        schemas.MEMBER_CHANGES: (120, factory.change),
        schemas.INTAKE: (150, factory.intake),
        schemas.CHECKOUTS: (150, factory.loan),
        schemas.RETURNS: (200, factory.item_return),
        schemas.POSTINGS: (100, factory.fine),
        schemas.REQUESTS: (300, factory.request),
    }
    tables = {
        table: factory.stored(table, *spec) for table, spec in table_specs.items()
    }
    tables |= {table: factory.feed(table, *spec) for table, spec in feed_specs.items()}
    return tables | {
        schemas.PERSON_INSERTS: factory.person_inserts(160),
        schemas.CATALOGUE_INSERTS: factory.inserts(100, factory.intake),
        schemas.LOAN_INSERTS: factory.inserts(100, factory.loan),
        schemas.FINE_INSERTS: factory.inserts(100, factory.fine),
    }
