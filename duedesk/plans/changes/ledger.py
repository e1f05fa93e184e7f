"""Track processed requests so that applying a feed is idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from duedesk.operators.identity import assign_keys
from duedesk.schemas import Table
from duedesk.sources.store import Store

ACCEPTED = "accepted"


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


@dataclass(frozen=True)
class OutcomeLog:
    """The two log tables that a step publishes in the same version as its data changes.

    ``<name>_outcomes`` has one row per request. ``<name>_refusals`` has the rejected requests as
    submitted, with their ``reason``, for desk staff to correct.
    """

    name: str
    call_id: str

    @property
    def outcomes(self) -> str:
        return f"{self.name}_outcomes"

    @property
    def refusals(self) -> str:
        return f"{self.name}_refusals"

    def new_calls(self, store: Store, requests: DataFrame) -> DataFrame | None:
        """Return unprocessed requests, deduplicated by ID, or None if earlier runs left nothing to process."""
        if store.holds(self.outcomes):
            # IDs are mostly increasing, so a lower bound lets the scan skip older files of the log.
            min_id = requests.agg(F.min(self.call_id)).first()[0]
            processed = store.read(self.outcomes).filter(col(self.call_id) >= min_id)
            requests = requests.join(processed, self.call_id, "left_anti")
            if requests.isEmpty():
                return None
        return requests.dropDuplicates([self.call_id])

    def not_overtaken(
        self,
        store: Store,
        requests: DataFrame,
        key: str,
        condition: Column | bool = True,
    ) -> DataFrame:
        """Drop requests superseded by a newer logged request for the same ``key``.

        Expects one new request per key. Only logged requests that match ``condition`` are considered.
        """
        if not store.holds(self.outcomes):
            return requests
        min_id = requests.agg(F.min(self.call_id)).first()[0]
        newer_outcomes = store.read(self.outcomes).filter(
            (col(self.call_id) > min_id) & condition
        )
        latest_ids = newer_outcomes.groupBy(key).agg(
            F.max(self.call_id).alias("_newest")
        )
        joined = requests.join(latest_ids, key, "left")
        return joined.filter(
            isnull("_newest") | (col(self.call_id) > col("_newest"))
        ).select(requests.columns)

    def record(self, store: Store, outcomes: DataFrame) -> None:
        store.append(self.outcomes, outcomes)

    def refuse(self, store: Store, rejected: DataFrame, columns: Sequence[str]) -> None:
        store.append(
            self.refusals, rejected.select(*columns, col("outcome").alias("reason"))
        )


def append_accepted(
    store: Store, table: Table, validated: DataFrame, request_id_col: str
) -> DataFrame:
    """Assign the table's next keys to accepted requests, in request ID order, and stage them as new rows.

    Returns all requests with the key column added, which is null for rejected requests.
    """
    keyed = assign_keys(
        validated,
        table.key,
        [request_id_col],
        store.last_key(table),
        where=is_accepted(),
    )
    store.append(table, keyed.rows.filter(is_accepted()), keyed.last_key)
    return keyed.rows
