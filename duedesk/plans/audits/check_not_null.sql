WITH flags AS (
    SELECT 'member_applications' AS table_name, application_id AS row_key,
           COLUMNS(['first_name', 'last_name', 'address_line1', 'postcode', 'city', 'date_of_birth', 'username',
                    'password', 'salt', 'membership_start_date']) IS NULL AS "\0"
    FROM member_applications
    UNION ALL BY NAME
    SELECT 'catalogue_intake' AS table_name, intake_id AS row_key,
           COLUMNS(['item_title', 'item_type', 'author', 'year_of_publication', 'added_date', 'current_status'])
               IS NULL AS "\0"
    FROM catalogue_intake
    UNION ALL BY NAME
    SELECT 'checkouts' AS table_name, checkout_id AS row_key,
           COLUMNS(['member_id', 'item_id', 'loan_date', 'due_date']) IS NULL AS "\0"
    FROM checkouts
    UNION ALL BY NAME
    SELECT 'fine_postings' AS table_name, posting_id AS row_key, COLUMNS(['loan_id', 'fine_owed']) IS NULL AS "\0"
    FROM fine_postings
)
SELECT DISTINCT table_name, row_key, column_name
FROM flags UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE is_missing
