WITH emails (target_table, email_address, pending) AS (
    SELECT 'members', email_address, false FROM members
    UNION ALL
    SELECT 'members', email_address, true FROM (SELECT DISTINCT application_id, email_address FROM member_applications)
    UNION ALL
    SELECT 'archived_members', email_address, false FROM archived_members
    UNION ALL
    SELECT 'archived_members', email_address, true FROM members
    WHERE member_id IN (SELECT member_id FROM member_changes WHERE change_kind = 'delete')
)
SELECT target_table, lower(rtrim(email_address, ' ')) AS email_key,
       count(*) AS row_count, count(*) FILTER (pending) AS pending_rows
FROM emails
GROUP BY ALL
HAVING count(*) > 1
