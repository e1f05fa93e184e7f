"""The view and functions that expose the library data to SQL users.

================================================  ===================================================
``loan_history``                                  view: loans with their item details and fines
``search_catalogue(search_text)``                 table function: matching items, newest first
``loans_on_date(on_date)``                        number of loans made on a date
``overdue_days(loan_date, due_date)``             signed number of days from the due date to today
``fine_owed(loan_date, due_date, daily_rate)``    fine for the overdue days, never negative
================================================  ===================================================

The functions are SQL UDFs, which Spark inlines and optimises with the calling query: a per-row call to
``loans_on_date`` becomes one aggregation and a join. The last two accept ``loan_date`` but ignore it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duedesk.functions.patterns import search_regex_sql
from duedesk.plans.reports.history import HISTORY_VIEW, build_history_report
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, FINES, LOANS
from duedesk.session import map_concurrently
from duedesk.sources.namespace import quote_identifier
from duedesk.sources.tables import read_tables

# Most loans have no fine, so a bitmap of fined loan IDs filters them out before the shuffle. The bitmap wraps
# around after this many words to bound the broadcast size; the join then drops any false positives.
_FINED_BITMAP_WORDS = 2**21

_HISTORY_SQL = """
    WITH fined AS (
        SELECT pmod(shiftright(loan_id, 6), {words}) AS word,
               bit_or(shiftleft(1L, CAST(pmod(loan_id, 64) AS INT))) AS bits
        FROM {prefix}fine_repayments
        GROUP BY ALL
    ), marked_loans AS (
        SELECT /*+ BROADCAST(fined) */ loan_id, item_id, loan_date, due_date
        FROM {prefix}loans LEFT SEMI JOIN fined
        ON pmod(shiftright(loan_id, 6), {words}) = word AND bit_get(bits, CAST(pmod(loan_id, 64) AS INT)) = 1
    )
    SELECT loan_id, item_id, item_type, item_title, loan_date, due_date,
           fine_owed, amount_repaid, date_of_repayment, repayment_method,
           CAST(fine_owed - coalesce(amount_repaid, 0) AS DECIMAL(19, 4)) AS outstanding_balance
    FROM {prefix}fine_repayments JOIN marked_loans USING (loan_id) JOIN {prefix}catalogue USING (item_id)
    ORDER BY loan_id, fine_id
"""

_FUNCTION_TEMPLATES = (
    """search_catalogue(search_text STRING) RETURNS TABLE RETURN
       SELECT * FROM {prefix}catalogue
       WHERE rlike(lower(item_title), {search_regex})
       ORDER BY year_of_publication DESC, item_id""",
    # Daily counts are small (one row per date), and broadcasting them avoids join skew on busy dates.
    """loans_on_date(on_date DATE) RETURNS BIGINT RETURN
       SELECT /*+ BROADCAST(daily) */ coalesce(sum(loans), 0)
       FROM (SELECT loan_date, count(*) AS loans FROM {prefix}loans GROUP BY loan_date) AS daily
       WHERE loan_date = on_date""",
    """overdue_days(loan_date DATE, due_date DATE) RETURNS INT RETURN
       datediff(DATE '{today}', due_date)""",
    """fine_owed(loan_date DATE, due_date DATE, daily_rate DECIMAL(19, 4)) RETURNS DECIMAL(19, 4) RETURN
       daily_rate * datediff(greatest(DATE '{today}', due_date), due_date)""",
)

_FINED_LOANS_SEARCH_SQL = """
    SELECT loan_id, item_title, history_rows,
           loans_on_date(loan_date) AS loans_that_day,
           overdue_days(loan_date, due_date) AS overdue_days,
           fine_owed(loan_date, due_date, :daily_rate) AS fine_today
    FROM (
        SELECT loan_id, item_title, loan_date, due_date, min(item_id) AS item_id, count(*) AS history_rows
        FROM loan_history
        GROUP BY ALL
    )
    LEFT SEMI JOIN search_catalogue(:search_text) USING (item_id)
"""


def register_routines(
    loans: DataFrame, catalogue: DataFrame, fines: DataFrame, today: date
) -> None:
    """Register the view and the four functions for the session, replacing any existing definitions."""
    loans.createOrReplaceTempView("routines_loans")
    catalogue.createOrReplaceTempView("routines_catalogue")
    build_history_report(loans, catalogue, fines).createOrReplaceTempView(HISTORY_VIEW)
    for definition in _render_function_definitions("routines_", today):
        loans.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def publish_routines(spark: SparkSession, namespace: str, today: date) -> None:
    """Create the view and the four functions as permanent objects in a namespace that contains the tables.

    They reference the tables by name, so they always read current data. ``today`` is fixed until the next publish.
    Spark resolves table functions only in the current database, so the search requires ``USE <namespace>``.
    """
    prefix = f"{quote_identifier(namespace)}."
    statements = [
        f"VIEW {prefix}{HISTORY_VIEW} AS {_HISTORY_SQL.format(prefix=prefix, words=_FINED_BITMAP_WORDS)}"
    ]
    statements += [
        f"FUNCTION {prefix}{definition}"
        for definition in _render_function_definitions(prefix, today)
    ]
    map_concurrently(
        spark, lambda statement: spark.sql(f"CREATE OR REPLACE {statement}"), statements
    )


def _render_function_definitions(prefix: str, today: date) -> list[str]:
    """Render the SQL function definitions for the tables whose names start with ``prefix``."""
    params = {
        "prefix": prefix,
        "search_regex": search_regex_sql("search_text"),
        "today": today.isoformat(),
    }
    return [template.format(**params) for template in _FUNCTION_TEMPLATES]


def sql_routines(
    spark: SparkSession,
    data_dir: str,
    search_text: str = "the ",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Register the SQL routines and use all five to list fined loans for the items matching a search."""
    register_routines(
        *read_tables(spark, data_dir, LOANS, CATALOGUE, FINES), policy.today
    )
    return spark.sql(
        _FINED_LOANS_SEARCH_SQL,
        args={"search_text": search_text, "daily_rate": policy.daily_rate},
    )
