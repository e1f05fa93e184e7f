WITH feeds AS (
    SELECT 'member_applications' AS table_name, application_id AS row_key, first_name, last_name, address_line1,
           address_line2, postcode, city, username, password, email_address, telephone_number
    FROM member_applications
    UNION ALL BY NAME
    SELECT 'member_changes' AS table_name, change_id AS row_key, last_name, telephone_number FROM member_changes
    UNION ALL BY NAME
    SELECT 'catalogue_intake' AS table_name, intake_id AS row_key, item_title, item_type, author, isbn, current_status
    FROM catalogue_intake
    UNION ALL BY NAME
    SELECT 'fine_postings' AS table_name, posting_id AS row_key, repayment_method FROM fine_postings
)
SELECT DISTINCT table_name, row_key, column_name,
       length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INTEGER AS text_length,
       CASE WHEN column_name = 'author' THEN 150
            WHEN column_name = 'email_address' THEN 100
            WHEN column_name = 'item_title' THEN 80
            WHEN column_name IN ('telephone_number', 'isbn', 'current_status') THEN 20
            WHEN column_name = 'repayment_method' THEN 6
            ELSE 50 END AS declared_width
FROM feeds UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE text_length > declared_width
