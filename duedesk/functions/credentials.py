"""The two password hashing schemes used by stored accounts.

A single round of SHA-512 is too weak for password storage. It is kept so that existing hashes still verify.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, encode, lower, sha2, unhex, upper, uuid

from duedesk.functions.columns import ColumnOrName


def generate_salt() -> Column:
    """Generate an upper-case GUID per row. Non-deterministic: write the rows and read them back before use."""
    return upper(uuid())


def salted_hash(password: ColumnOrName, salt: ColumnOrName) -> Column:
    """Hash with the current scheme: SHA-512 of the password plus the upper-cased salt, in UTF-16LE."""
    return unhex(sha2(encode(concat(password, upper(salt)), "UTF-16LE"), 512))


def unsalted_hash(password: ColumnOrName) -> Column:
    """Hash with the legacy scheme: SHA-512 of the password alone, in UTF-8."""
    return unhex(sha2(password, 512))


def as_hex(digest: ColumnOrName) -> Column:
    """Format a digest as lower-case hex for reports."""
    return lower(F.hex(digest))
