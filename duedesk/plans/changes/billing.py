"""Nightly billing: issue new fines for overdue amounts that haven't been charged yet."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from duedesk.functions.fines import overdue_columns
from duedesk.operators.identity import assign_keys
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import FINES, LOANS, MONEY
from duedesk.sources.scratch import materialise, new_scratch_path
from duedesk.sources.store import Store

# Audit table with (fine_id, run_date, loan_id, fine_owed) for every fine issued by billing.
CHARGES = "overdue_charges"

_LAST_DAY_BILLED = "last_day_billed"


def compute_unbilled_fines(assessed_loans: DataFrame, fines: DataFrame) -> DataFrame:
    """Return (loan_id, fine_owed): each loan's overdue amount in excess of its existing fines, paid or unpaid."""
    charged = fines.groupBy("loan_id").agg(F.sum("fine_owed").alias("charged"))
    unbilled_amount = col("overdue_amount") - coalesce("charged", lit(0))
    overdue_loans = assessed_loans.filter(isnotnull("overdue_amount")).join(
        charged, "loan_id", "left"
    )
    return overdue_loans.filter(unbilled_amount > 0).select(
        "loan_id", unbilled_amount.cast(MONEY).alias("fine_owed")
    )


def run_nightly_billing(store: Store, policy: Policy) -> None:
    """Assess all loans using the policy's clock and rate, and stage a fine for each undercharged loan.

    Only the unbilled amount is charged, so reruns are idempotent and missed runs are caught up.
    A run dated before the last billed day is skipped.
    """
    if policy.today.toordinal() < store.progress.get(_LAST_DAY_BILLED, 0):
        return
    loans, fines = store.read_all(LOANS, FINES)
    overdue_exprs = overdue_columns(policy)
    charges = materialise(
        compute_unbilled_fines(loans.withColumns(overdue_exprs), fines)
    )
    if _LAST_DAY_BILLED in store.progress:
        # Upsert only changed rows: after the first run, few loans other than open ones change.
        stale_loans = loans.filter(
            ~struct(*overdue_exprs).eqNullSafe(struct(*overdue_exprs.values()))
        )
        store.upsert(
            LOANS, materialise(stale_loans.withColumns(overdue_exprs)), "loan_id"
        )
    else:
        store.replace(LOANS, loans.withColumns(overdue_exprs))

    keyed = assign_keys(charges, "fine_id", ["loan_id"], store.last_key(FINES))
    issued = keyed.rows.withColumn("outstanding_balance", col("fine_owed"))
    nulls = {
        field.name: lit(None).cast(field.type)
        for field in FINES.fields
        if field.name not in issued.columns
    }
    store.append(FINES, issued.withColumns(nulls), keyed.last_key)
    store.append(
        CHARGES,
        issued.select(
            "fine_id", lit(policy.today).alias("run_date"), "loan_id", "fine_owed"
        ),
    )
    store.progress[_LAST_DAY_BILLED] = policy.today.toordinal()


def bill_overdue_fines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_dates: Sequence[date] = (date(2023, 4, 5), date(2023, 4, 6), date(2023, 4, 12)),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reassess all loans for each run date and record unbilled amounts as new fines.

    Each run starts from the published version and publishes its loans and fines together.
    """
    if not run_dates:
        raise ValueError("name at least one night to bill")
    store_dir = store_dir or new_scratch_path(spark)
    for run_date in sorted(run_dates):
        store = Store(spark, data_dir, store_dir)
        run_nightly_billing(
            store,
            dataclasses.replace(
                policy, clock=datetime.combine(run_date, policy.clock.time())
            ),
        )
        store.publish()
    return store.read(CHARGES).filter(col("run_date").isin(*run_dates))
