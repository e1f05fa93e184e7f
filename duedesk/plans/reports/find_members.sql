WITH names AS (
    SELECT member_id, 'first_name' AS request_kind, first_name AS name FROM members
    UNION ALL
    SELECT member_id, 'last_name', last_name FROM members
), asked AS (
    SELECT member_id, count(DISTINCT request_id) AS request_count
    FROM names JOIN desk_requests USING (request_kind)
    WHERE lower(rtrim(name, ' ')) = lower(rtrim(search_text, ' '))
    GROUP BY ALL
)
SELECT * REPLACE (lower(hex(password_hash)) AS password_hash)
FROM members JOIN asked USING (member_id)
