"""Schemas of the five stored tables, the seven desk feeds and the four direct-insert feeds.

Parquet does not enforce length, not-null or key constraints. They are declared once here and
shared by the readers, loaders and audits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)
BYTES = BinaryType()
BOOLEAN = BooleanType()


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum length in UTF-16 code units. ``parent`` names the table that a foreign
    key references. A ``derived`` column is computed by jobs, so an export may omit it.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    parent: str | None = None
    derived: bool = False


@dataclass(frozen=True)
class Table:
    """The definition of a stored table or feed. The first field is its key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def input_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.derived]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def parents(self) -> dict[str, Table]:
        """The parent table of each foreign key column."""
        return {
            field.name: TABLES[field.parent] for field in self.fields if field.parent
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _define_stored_table(name: str, key_col: str, *fields: Field) -> Table:
    return Table(name, (Field(key_col, KEY, required=True), *fields))


def _define_feed(name: str, event_id_col: str, *fields: Field) -> Table:
    """Define a desk feed. Events are applied in ID order and may be redelivered as exact duplicates."""
    header = (
        Field(event_id_col, KEY),
        Field("entered_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
    )
    return Table(name, (*header, *fields))


def _define_insert_feed(
    name: str, target: Table, *extra_fields: Field, as_text: tuple[DataType, ...] = ()
) -> Table:
    """Define an insert feed for ``target``, without its key. Rows sharing a ``statement_id`` insert atomically."""
    input_fields = (field for field in target.fields[1:] if not field.derived)
    value_fields = (
        Field(field.name, TEXT if field.type in as_text else field.type)
        for field in input_fields
    )
    return Table(
        name,
        (
            Field("insert_id", KEY),
            Field("statement_id", KEY),
            *extra_fields,
            *value_fields,
        ),
    )


_NAME_AND_ADDRESS = (
    Field("first_name", TEXT, required=True, width=50),
    Field("last_name", TEXT, required=True, width=50),
    Field("address_line1", TEXT, required=True, width=50),
    Field("address_line2", TEXT, width=50),
    Field("postcode", TEXT, required=True, width=50),
)
_CONTACT = (
    Field("email_address", TEXT, width=100),
    Field("telephone_number", TEXT, width=20),
)
_LOAN_TERMS = (
    Field("member_id", KEY, required=True, parent="members"),
    Field("item_id", KEY, required=True, parent="catalogue"),
    Field("loan_date", DATE, required=True),
    Field("due_date", DATE, required=True),
    Field("return_date", DATE),
)

MEMBERS = _define_stored_table(
    "members",
    "member_id",
    *_NAME_AND_ADDRESS,
    Field("city", TEXT, required=True, width=50),
    Field("date_of_birth", DATE, required=True),
    Field("username", TEXT, required=True, width=50),
    Field("password_hash", BYTES, required=True),
    Field("salt", TEXT, width=36),
    *_CONTACT,
    Field("membership_start_date", DATE, required=True),
    Field("membership_end_date", DATE),
)
CATALOGUE = _define_stored_table(
    "catalogue",
    "item_id",
    Field("item_title", TEXT, required=True, width=80),
    Field("item_type", TEXT, required=True, width=50),
    Field("author", TEXT, required=True, width=150),
    Field("year_of_publication", INT, required=True),
    Field("isbn", TEXT, width=20),
    Field("added_date", DATE, required=True),
    Field("current_status", TEXT, required=True, width=20),
    Field("lost_or_removed_date", DATE),
)
LOANS = _define_stored_table(
    "loans",
    "loan_id",
    *_LOAN_TERMS,
    Field("overdue_days", INT, derived=True),
    Field("overdue_amount", MONEY, derived=True),
)
FINES = _define_stored_table(
    "fine_repayments",
    "fine_id",
    Field("loan_id", KEY, required=True, parent="loans"),
    Field("fine_owed", MONEY, required=True),
    Field("amount_repaid", MONEY),
    Field("outstanding_balance", MONEY, derived=True),
    Field("date_of_repayment", TIMESTAMP),
    Field("repayment_method", TEXT, width=6),
)
# The archive generates its own surrogate keys: its member_id is unrelated to members.member_id.
ARCHIVE = _define_stored_table(
    "archived_members",
    "member_id",
    *_NAME_AND_ADDRESS,
    Field("city", TEXT, width=50),
    Field("date_of_birth", DATE, required=True),
    *_CONTACT,
    Field("membership_end_date", DATE),
)

APPLICATIONS = _define_feed(
    "member_applications",
    "application_id",
    *_NAME_AND_ADDRESS,
    Field("city", TEXT, required=True, width=50),
    Field("date_of_birth", DATE, required=True),
    Field("username", TEXT, required=True, width=50),
    Field("password", TEXT, required=True, width=50),
    Field("salt", TEXT, required=True),
    *_CONTACT,
    Field("membership_start_date", DATE, required=True),
    Field("membership_end_date", DATE),
)
MEMBER_CHANGES = _define_feed(
    "member_changes",
    "change_id",
    Field("change_kind", TEXT),
    Field("member_id", KEY),
    Field("last_name", TEXT, width=50),
    Field("telephone_number", TEXT, width=20),
)
INTAKE = _define_feed(
    "catalogue_intake",
    "intake_id",
    Field("item_id", KEY),
    *(
        Field(field.name, TEXT, field.required, field.width)
        for field in CATALOGUE.fields[1:]
    ),
)
CHECKOUTS = _define_feed("checkouts", "checkout_id", *_LOAN_TERMS)
RETURNS = _define_feed(
    "item_returns", "return_id", Field("item_id", KEY), Field("return_date", DATE)
)
POSTINGS = _define_feed(
    "fine_postings",
    "posting_id",
    Field("loan_id", KEY, required=True, parent="loans"),
    Field("fine_owed", MONEY, required=True),
    Field("amount_repaid", MONEY),
    Field("repayment_method", TEXT, width=6),
)
REQUESTS = _define_feed(
    "desk_requests",
    "request_id",
    Field("request_kind", TEXT),
    Field("search_text", TEXT),
    Field("item_id", KEY),
    Field("on_date", DATE),
)

PERSON_INSERTS = _define_insert_feed(
    "person_inserts", MEMBERS, Field("to_archive", BOOLEAN), as_text=(DATE,)
)
CATALOGUE_INSERTS = _define_insert_feed(
    "catalogue_inserts", CATALOGUE, as_text=(DATE, INT)
)
LOAN_INSERTS = _define_insert_feed("loan_inserts", LOANS)
FINE_INSERTS = _define_insert_feed("fine_inserts", FINES)

STORED_TABLES = (MEMBERS, CATALOGUE, LOANS, FINES, ARCHIVE)
CHANGE_FEEDS = (APPLICATIONS, MEMBER_CHANGES, INTAKE, CHECKOUTS, RETURNS, POSTINGS)
DIRECT_INSERTS = (PERSON_INSERTS, CATALOGUE_INSERTS, LOAN_INSERTS, FINE_INSERTS)
TABLES = {
    table.name: table
    for table in (*STORED_TABLES, *CHANGE_FEEDS, REQUESTS, *DIRECT_INSERTS)
}
