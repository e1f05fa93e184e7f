-- The members whose delete succeeds when loans don't block it, with their call and new archive key.
WITH asked AS (
    SELECT member_id, min(change_id) AS change_id FROM member_changes WHERE change_kind = 'delete' GROUP BY ALL
), deleted AS (
    SELECT m.*, change_id
    FROM asked JOIN members m USING (member_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM archived_members a
        WHERE lower(rtrim(a.email_address, ' ')) IS NOT DISTINCT FROM lower(rtrim(m.email_address, ' '))
    )
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(m.email_address, ' ')) ORDER BY change_id) = 1
)
SELECT *, (SELECT coalesce(max(member_id), 0) FROM archived_members)
          + row_number() OVER (ORDER BY change_id) AS archive_id
FROM deleted
