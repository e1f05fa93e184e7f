-- Each step's own statement runs with the table names bound to what the steps before it left.
WITH items_added AS MATERIALIZED (
    SELECT item_id FROM catalogue UNION ALL SELECT item_id FROM {{append_rows}} WHERE outcome = 'accepted'
), members_added AS MATERIALIZED (
    SELECT member_id, email_address FROM members
    UNION ALL
    SELECT member_id, email_address FROM {{application_outcomes}} WHERE outcome = 'accepted'
), loans_added AS MATERIALIZED (
    WITH members AS (SELECT * FROM members_added), catalogue AS (SELECT * FROM items_added)
    SELECT loan_id, member_id, item_id, return_date FROM loans
    UNION ALL
    SELECT loan_id, member_id, item_id, return_date FROM {{record_loans}} WHERE outcome = 'accepted'
), fines_added AS MATERIALIZED (
    WITH loans AS (SELECT * FROM loans_added)
    SELECT fine_id, loan_id FROM fine_repayments
    UNION ALL
    SELECT fine_id, loan_id FROM {{record_repayments}} WHERE outcome = 'accepted'
), released AS MATERIALIZED (
    WITH loans AS (SELECT * FROM loans_added)
    SELECT item_id FROM {{release_returned_items}} WHERE new_status <> old_status
), archive_added AS MATERIALIZED (
    WITH members AS (SELECT * FROM members_added)
    SELECT member_id FROM archived_members UNION ALL SELECT archive_id FROM {{deleted_members}}
), removed AS MATERIALIZED (
    WITH members AS (SELECT * FROM members_added), loans AS (SELECT * FROM loans_added),
         fine_repayments AS (SELECT * FROM fines_added)
    SELECT table_name, row_key, true AS is_removed FROM {{cascade_delete}}
), ever_held (table_name, row_key, is_old) AS (
    SELECT 'members', member_id, member_id IN (SELECT member_id FROM members) FROM members_added
    UNION ALL SELECT 'catalogue', item_id, item_id IN (SELECT item_id FROM catalogue) FROM items_added
    UNION ALL SELECT 'loans', loan_id, loan_id IN (SELECT loan_id FROM loans) FROM loans_added
    UNION ALL SELECT 'fine_repayments', fine_id, fine_id IN (SELECT fine_id FROM fine_repayments) FROM fines_added
    UNION ALL
    SELECT 'archived_members', member_id, member_id IN (SELECT member_id FROM archived_members) FROM archive_added
), changed (table_name, row_key, is_changed) AS (
    SELECT 'members', member_id, true FROM (
        SELECT member_id, last_name, telephone_number FROM {{update_member_details}}
        EXCEPT SELECT member_id, last_name, telephone_number FROM members
    )
    UNION ALL SELECT 'loans', loan_id, true FROM {{record_returns}} WHERE return_date IS DISTINCT FROM old_return_date
    UNION ALL SELECT 'catalogue', item_id, true FROM released
)
SELECT table_name,
       count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (NOT is_old AND is_removed IS NULL) AS rows_added,
       count(*) FILTER (is_old AND is_removed) AS rows_removed,
       count(*) FILTER (is_changed AND is_removed IS NULL) AS rows_changed,
       count(row_key) FILTER (is_removed IS NULL) AS rows_after,
       coalesce(max(row_key), 0) AS last_key
FROM unnest(['members', 'catalogue', 'loans', 'fine_repayments', 'archived_members']) AS stored_tables (table_name)
LEFT JOIN ever_held USING (table_name)
LEFT JOIN removed USING (table_name, row_key)
LEFT JOIN changed USING (table_name, row_key)
GROUP BY ALL
