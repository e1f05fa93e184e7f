"""Overdue and fine calculations. Amounts are exact decimals throughout.

The three overdue rules differ intentionally:

* ``days_past_due`` is signed and ignores the return date;
* ``accrued_fine`` charges for those days, and is 0 until the due date has passed;
* ``days_late`` stops at the return date, and is null for a loan that is on time.

The expressions reference loan and fine columns by their schema names.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, when

from duedesk.functions.columns import ColumnOrName, as_column
from duedesk.policy import Policy
from duedesk.schemas import MONEY


def calculate_fine(days: ColumnOrName, daily_rate: Decimal | Column | None) -> Column:
    """Multiply the days by the daily rate, returning null if either is null."""
    return (as_column(days) * lit(daily_rate).cast(MONEY)).cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a monetary column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)


def days_past_due(today: date) -> Column:
    """Return the days from the due date to today, negative if the due date is in the future."""
    return datediff(lit(today), "due_date")


def accrued_fine(today: date, daily_rate: Decimal | Column | None) -> Column:
    """Return the fine for the days past due: 0 if not yet due, null if the due date or rate is null."""
    days = days_past_due(today)
    return calculate_fine(when(days < 0, 0).otherwise(days), daily_rate)


def days_late(today: date) -> Column:
    """Return the days from the due date to the return date (today for open loans), or null if not positive."""
    days = datediff(coalesce("return_date", lit(today)), "due_date")
    return when(days > 0, days)


def overdue_columns(policy: Policy) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that derives a loan's ``overdue_days`` and ``overdue_amount``."""
    days = days_late(policy.today)
    return {
        "overdue_days": days,
        "overdue_amount": calculate_fine(days, policy.daily_rate),
    }


def is_open() -> Column:
    """Check whether a loan has not been returned yet."""
    return isnull("return_date")


def is_overdue(today: date) -> Column:
    """Check whether a loan is open and was due before today."""
    return is_open() & (col("due_date") < today)


def balance() -> Column:
    """Return the outstanding balance of a fine, negative if overpaid."""
    return (col("fine_owed") - coalesce("amount_repaid", lit(0))).cast(MONEY)
