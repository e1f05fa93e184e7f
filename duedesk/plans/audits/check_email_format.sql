WITH emails (table_name, row_key, email_address) AS (
    SELECT 'members', member_id, email_address FROM members
    UNION SELECT 'archived_members', member_id, email_address FROM archived_members
    UNION SELECT 'member_applications', application_id, email_address FROM member_applications
)
SELECT * FROM emails WHERE NOT regexp_full_match(email_address, '(?s).+@.+\..+')
