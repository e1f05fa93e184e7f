WITH asked AS (
    SELECT member_id, min(change_id) AS change_id
    FROM member_changes WHERE change_kind = 'delete' AND member_id IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT asked.*, m.member_id IS NOT NULL AS known, lower(rtrim(email_address, ' ')) AS email_key,
           (SELECT count(*) FROM loans WHERE loans.member_id = asked.member_id) AS loan_count
    FROM asked LEFT JOIN members m ON m.member_id = asked.member_id
)
SELECT member_id, change_id, CASE
    WHEN NOT known THEN 'unknown'
    WHEN loan_count > 0 THEN 'has_loans'
    WHEN row_number() OVER (PARTITION BY known, loan_count > 0, email_key ORDER BY change_id) > 1 OR EXISTS (
        SELECT 1 FROM archived_members WHERE lower(rtrim(email_address, ' ')) IS NOT DISTINCT FROM email_key
    ) THEN 'archive_conflict'
    ELSE 'deleted' END AS outcome, loan_count
FROM counted
