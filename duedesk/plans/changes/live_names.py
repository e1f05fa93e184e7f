"""Apply the daily feeds sequentially while SQL users see each update without refreshing any catalog object."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duedesk.operators.joins import union_all
from duedesk.plans.changes.catalogue import merge_catalogue_updates
from duedesk.plans.changes.checkouts import record_loans
from duedesk.plans.changes.deletions import cascade_delete
from duedesk.plans.changes.loading import publish_tables
from duedesk.plans.changes.postings import record_repayments
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.session import shuffle_partitions
from duedesk.sources.namespace import quote_identifier
from duedesk.sources.scratch import materialise, new_scratch_path

_SUMMARY_METRICS_SQL = """
    WITH history AS (
        SELECT named_struct(
            'rows', count(*),
            'outstanding', CAST(coalesce(sum(outstanding_balance), 0) AS DECIMAL(19, 4)),
            'title_length', coalesce(sum(length(item_title)), 0)
        )
        FROM loan_history
    ), on_date AS (
        SELECT loans_on_date(col) AS loans FROM explode(array(:on_date))
    )
    SELECT (SELECT count(*) FROM members) AS member_rows,
           (SELECT count(*) FROM catalogue) AS item_rows,
           loan_rows,
           (SELECT count(*) FROM fine_repayments) AS fine_rows,
           (SELECT count(*) FROM archived_members) AS archive_rows,
           history.rows AS history_rows,
           history.outstanding AS history_outstanding,
           history.title_length AS history_title_length,
           (SELECT count(*) FROM search_catalogue(:search_text)) AS search_matches,
           (SELECT max(loans) FROM on_date) AS loans_on_date,
           total_overdue_days,
           total_fine_owed
    FROM (
        SELECT count(*) AS loan_rows,
               coalesce(sum(days), 0) AS total_overdue_days,
               CAST(coalesce(sum(fine), 0) AS DECIMAL(19, 4)) AS total_fine_owed,
               (SELECT * FROM history) AS history
        FROM (
            SELECT overdue_days(loan_date, due_date) AS days,
                   fine_owed(loan_date, due_date, :daily_rate) AS fine
            FROM loans
        )
    )
"""


def query_summary_metrics(
    spark: SparkSession, namespace: str, search_text: str, on_date: date, policy: Policy
) -> DataFrame:
    """Return one row of counts and sums from the namespace's ten SQL objects. Also sets the current namespace."""
    spark.sql(f"USE {quote_identifier(namespace)}")
    return spark.sql(
        _SUMMARY_METRICS_SQL,
        {
            "search_text": search_text,
            "on_date": on_date,
            "daily_rate": policy.daily_rate,
        },
    )


def live_namespace(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    namespace: str | None = None,
    search_text: str = "the ",
    on_date: date = date(2023, 3, 27),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the SQL objects, apply four feeds sequentially, and query summary metrics after each stage.

    The namespace defaults to ``circulation``, or ``circulation_live_trial`` for a run without a store.
    """
    namespace = namespace or ("circulation" if store_dir else "circulation_live_trial")
    store_dir = store_dir or new_scratch_path(spark)
    stages = (
        partial(publish_tables, namespace=namespace, policy=policy),
        merge_catalogue_updates,
        partial(record_loans, policy=policy),
        partial(record_repayments, policy=policy),
        cascade_delete,
    )
    # Read from a separate session that shares only the catalog with the jobs.
    reader_session = spark.newSession()
    stage_metrics = []
    reader_session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions(spark))
    for stage_index, job in enumerate(stages):
        job(spark, data_dir, store_dir)
        metrics = query_summary_metrics(
            reader_session, namespace, search_text, on_date, policy
        )
        stage_metrics.append(
            materialise(metrics.select(lit(stage_index).alias("stage"), "*"), spark)
        )
    return union_all(stage_metrics)
