WITH totals AS (
    SELECT 'members' AS table_name, count(*) AS row_count, coalesce(max(member_id), 0) AS last_key,
           count(*) - count(COLUMNS(*)) AS "\0" FROM members
    UNION ALL BY NAME
    SELECT 'catalogue' AS table_name, count(*) AS row_count, coalesce(max(item_id), 0) AS last_key,
           count(*) - count(COLUMNS(*)) AS "\0" FROM catalogue
    UNION ALL BY NAME
    SELECT 'loans' AS table_name, count(*) AS row_count, coalesce(max(loan_id), 0) AS last_key,
           count(*) - count(COLUMNS(*)) AS "\0" FROM loans
    UNION ALL BY NAME
    SELECT 'fine_repayments' AS table_name, count(*) AS row_count, coalesce(max(fine_id), 0) AS last_key,
           count(*) - count(COLUMNS(*)) AS "\0" FROM fine_repayments
    UNION ALL BY NAME
    SELECT 'archived_members' AS table_name, count(*) AS row_count, coalesce(max(member_id), 0) AS last_key,
           count(*) - count(COLUMNS(*)) AS "\0" FROM archived_members
)
SELECT table_name, column_name, row_count, null_count, last_key
FROM totals UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count, last_key))))
