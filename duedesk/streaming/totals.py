"""Running totals initialised from the exported tables, counting each event once in any arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from duedesk.functions.fines import balance
from duedesk.operators.joins import semi_join_by_key, union_all
from duedesk.plans.changes.ledger import is_accepted
from duedesk.plans.changes.postings import validate_postings
from duedesk.schemas import CHECKOUTS, FINES, KEY, LOANS, POSTINGS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store
from duedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_feed_stream,
    run_stream_exactly_once,
)

DAILY_LOAN_COUNTS = "daily_loan_counts"
FINE_BALANCES = "fine_balances"


class _Totals:
    """A stored table of sums by key, seeded from ``initial_df``: a key column, then the amount columns."""

    def __init__(self, name: str, initial_df: DataFrame) -> None:
        self.name = name
        self._opening = initial_df
        self._key = initial_df.columns[0]

    def add(self, store: Store, amounts: DataFrame) -> None:
        """Add ``amounts`` to the totals and stage the result. Missing amount columns count as zero."""
        if not store.holds(self.name):
            store.replace(self.name, self._summed(self._opening, amounts))
            return
        amounts = materialise(amounts)
        affected_totals = semi_join_by_key(store.read(self.name), amounts, self._key)
        store.upsert(
            self.name, materialise(self._summed(affected_totals, amounts)), self._key
        )

    def read(self, store: Store) -> DataFrame:
        return (
            store.read(self.name)
            if store.holds(self.name)
            else self._summed(self._opening)
        )

    def _summed(self, *dfs: DataFrame) -> DataFrame:
        sum_exprs = (
            coalesce(F.sum(field.name), lit(0)).cast(field.dataType).alias(field.name)
            for field in self._opening.schema.fields[1:]
        )
        return union_all(dfs).groupBy(self._key).agg(*sum_exprs)


def stream_daily_loan_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update daily loan counts as checkouts arrive, including late-arriving ones."""
    store = Store(spark, data_dir, store_dir)
    one, zero = lit(1).cast(KEY), lit(0).cast(KEY)
    initial_counts = store.exported(LOANS).select(
        "loan_date",
        one.alias("stored_loans"),
        zero.alias("new_checkouts"),
        one.alias("total_loans"),
    )
    counts = _Totals(DAILY_LOAN_COUNTS, initial_counts)

    def update_counts(store: Store, checkouts: DataFrame) -> None:
        counts.add(
            store,
            checkouts.select(
                "loan_date", one.alias("new_checkouts"), one.alias("total_loans")
            ),
        )

    stream = (
        open_feed_stream(store, CHECKOUTS, pace)
        .select("checkout_id", "loan_date")
        .dropna()
    )
    run_stream_exactly_once(
        store, counts.name, stream, ["checkout_id"], update_counts, pace
    )
    return counts.read(store)


def stream_fine_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each member's fine balance as fines and repayments are posted."""
    store = Store(spark, data_dir, store_dir)
    opening_balances = (
        store.exported(FINES)
        .join(store.exported(LOANS), "loan_id")
        .select(
            "member_id",
            balance().alias("opening_balance"),
            lit(0).cast(KEY).alias("postings"),
            balance().alias("balance"),
        )
    )
    balances = _Totals(FINE_BALANCES, opening_balances)

    def update_balances(store: Store, postings: DataFrame) -> None:
        valid_postings = validate_postings(postings, store.read(LOANS)).filter(
            is_accepted()
        )
        balances.add(
            store,
            valid_postings.select(
                "member_id", lit(1).alias("postings"), balance().alias("balance")
            ),
        )

    run_stream_exactly_once(
        store,
        balances.name,
        open_feed_stream(store, POSTINGS, pace),
        ["posting_id"],
        update_balances,
        pace,
    )
    return balances.read(store)
