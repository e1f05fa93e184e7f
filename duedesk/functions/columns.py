"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from duedesk.schemas import TIMESTAMP

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty iterable evaluates to false."""
    return reduce(or_, conditions, lit(False))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit(timestamp)`` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast(TIMESTAMP)


def zero_if_null(*column_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that fills nulls with 0, for counts and sums after an outer join."""
    return {name: coalesce(name, lit(0)) for name in column_names}
