"""Job registry. A job is a function that takes ``(spark, data_dir)`` plus options and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from duedesk.plans.audits.credentials import shared_password_audit, verify_credentials
from duedesk.plans.audits.integrity import (
    check_email_format,
    check_foreign_keys,
    check_lengths,
    check_not_null,
    check_primary_key,
    check_unique_email,
    integrity_report,
)
from duedesk.plans.audits.loan_records import (
    double_entries,
    loan_date_anomalies,
    overlapping_loans,
)
from duedesk.plans.audits.reconciliation import (
    fine_reconciliation,
    item_status_reconciliation,
)
from duedesk.plans.changes.billing import bill_overdue_fines
from duedesk.plans.changes.catalogue import (
    append_rows,
    merge_catalogue_updates,
    typed_load,
)
from duedesk.plans.changes.checkouts import assess_loans, record_loans
from duedesk.plans.changes.deletions import (
    archive_deleted_members,
    cascade_delete,
    delete_members,
)
from duedesk.plans.changes.inserts import insert_all
from duedesk.plans.changes.live_names import live_namespace
from duedesk.plans.changes.loading import assign_identity, publish_tables, table_scan
from duedesk.plans.changes.member_updates import (
    member_detail_history,
    update_member_details,
)
from duedesk.plans.changes.migration import migrate_database
from duedesk.plans.changes.monthly_history import refresh_loan_history
from duedesk.plans.changes.pending import apply_pending_changes
from duedesk.plans.changes.postings import outstanding_balances, record_repayments
from duedesk.plans.changes.purge import (
    delete_members_where,
    purge_impact_report,
    purge_settled_memberships,
)
from duedesk.plans.changes.quarantine import quarantine_orphans
from duedesk.plans.changes.registration import (
    hash_credentials,
    register_after_delete,
    register_members,
)
from duedesk.plans.changes.rehashing import rehash_unsalted_credentials
from duedesk.plans.changes.returns import (
    close_open_loans,
    record_returns,
    release_returned_items,
)
from duedesk.plans.linking.accounts import linked_member_groups, rejoined_members
from duedesk.plans.linking.people import fuzzy_member_matching
from duedesk.plans.linking.works import catalogue_work_groups, similar_titles
from duedesk.plans.models.demand import loan_demand_forecast
from duedesk.plans.models.lapses import member_lapse_model
from duedesk.plans.models.late_returns import late_return_model
from duedesk.plans.models.repayments import fine_repayment_model
from duedesk.plans.models.segments import member_segments
from duedesk.plans.readership.borrowing import (
    item_influence_rank,
    items_borrowed_together,
)
from duedesk.plans.readership.communities import reading_communities
from duedesk.plans.readership.recommendations import item_recommendations
from duedesk.plans.reports.accounts import (
    fine_ageing,
    member_account_summary,
    member_fine_ledger,
    repayment_takings,
)
from duedesk.plans.reports.circulation import (
    approx_active_borrowers,
    approx_loan_length_quantiles,
    circulation_rollup,
    daily_loans_out,
    member_cohort_retention,
    top_authors,
    top_items,
)
from duedesk.plans.reports.due import (
    due_soon_reminder_pages,
    due_soon_reminders,
    fine_owed,
    loans_due_soon,
    overdue_days,
    overdue_notices,
)
from duedesk.plans.reports.history import loan_history, member_loan_history
from duedesk.plans.reports.requests import (
    find_members,
    item_loans,
    item_lookup,
    loan_count_on_date,
    loan_counts_for_dates,
)
from duedesk.plans.reports.routines import sql_routines
from duedesk.plans.reports.search import (
    approx_frequent_searches,
    catalogue_search,
    catalogue_search_requests,
)
from duedesk.plans.reports.stock import (
    idle_stock,
    item_utilisation,
    lost_item_last_borrower,
)
from duedesk.streaming.contacts import stream_member_changes
from duedesk.streaming.desk_calls import (
    stream_checkout_intake,
    stream_item_returns,
    stream_member_archive,
    stream_member_registrations,
)
from duedesk.streaming.matching import stream_checkout_return_match
from duedesk.streaming.totals import stream_daily_loan_counts, stream_fine_balances
from duedesk.streaming.visits import stream_desk_visits

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "changes": (
        typed_load,
        append_rows,
        merge_catalogue_updates,
        record_loans,
        assess_loans,
        delete_members,
        cascade_delete,
        archive_deleted_members,
        table_scan,
        assign_identity,
        publish_tables,
        update_member_details,
        member_detail_history,
        refresh_loan_history,
        apply_pending_changes,
        record_repayments,
        outstanding_balances,
        purge_impact_report,
        purge_settled_memberships,
        quarantine_orphans,
        register_members,
        register_after_delete,
        hash_credentials,
        record_returns,
        release_returned_items,
        close_open_loans,
        insert_all,
        delete_members_where,
        live_namespace,
        migrate_database,
        bill_overdue_fines,
        rehash_unsalted_credentials,
    ),
    "streaming": (
        stream_member_changes,
        stream_member_registrations,
        stream_checkout_intake,
        stream_member_archive,
        stream_item_returns,
        stream_checkout_return_match,
        stream_daily_loan_counts,
        stream_fine_balances,
        stream_desk_visits,
    ),
    "reports": (
        member_account_summary,
        fine_ageing,
        member_fine_ledger,
        repayment_takings,
        circulation_rollup,
        daily_loans_out,
        top_items,
        top_authors,
        approx_active_borrowers,
        approx_loan_length_quantiles,
        member_cohort_retention,
        loans_due_soon,
        overdue_days,
        fine_owed,
        due_soon_reminders,
        due_soon_reminder_pages,
        overdue_notices,
        loan_history,
        member_loan_history,
        find_members,
        item_lookup,
        item_loans,
        loan_count_on_date,
        loan_counts_for_dates,
        sql_routines,
        catalogue_search,
        catalogue_search_requests,
        approx_frequent_searches,
        item_utilisation,
        idle_stock,
        lost_item_last_borrower,
    ),
    "audits": (
        verify_credentials,
        shared_password_audit,
        check_not_null,
        check_lengths,
        check_primary_key,
        check_unique_email,
        check_email_format,
        check_foreign_keys,
        integrity_report,
        loan_date_anomalies,
        overlapping_loans,
        double_entries,
        item_status_reconciliation,
        fine_reconciliation,
    ),
    "linking": (
        linked_member_groups,
        rejoined_members,
        fuzzy_member_matching,
        catalogue_work_groups,
        similar_titles,
    ),
    "readership": (
        items_borrowed_together,
        item_influence_rank,
        reading_communities,
        item_recommendations,
    ),
    "models": (
        loan_demand_forecast,
        member_lapse_model,
        late_return_model,
        fine_repayment_model,
        member_segments,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
