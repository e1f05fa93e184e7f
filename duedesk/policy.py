"""The reference time and lending rules, passed to jobs as a single parameter."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """The reference time and lending rules for a run.

    Jobs never read the wall clock, so reruns are deterministic. The default clock is a fixed
    timestamp; scheduled runs and the command line pass their own.

    Attributes:
        clock: the local time at the desk, as a naive datetime.
        daily_rate: the fine per overdue day.
        due_soon_days: how many days before its due date a loan counts as due soon.
        release_cutoff: only returns dated after this day make their item available.
        release_on_first_return: whether setting an open loan's first return date also makes the item
            available. By default, only a change from one return date to another does.
    """

    clock: datetime = datetime(2023, 4, 5, 12)
    daily_rate: Decimal = Decimal("0.10")
    due_soon_days: int = 5
    release_cutoff: date = date(2023, 1, 1)
    release_on_first_return: bool = False

    def __post_init__(self) -> None:
        if self.clock.tzinfo is not None:
            raise ValueError(
                "the clock is local desk time and must not carry a time zone"
            )

    @property
    def today(self) -> date:
        return self.clock.date()


DEFAULT_POLICY = Policy()


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date. 29 February becomes the 28th if the target year is not a leap year."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)
