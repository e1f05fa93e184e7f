-- The updates that have a last name, each once, with both values cut to their widths in UTF-16 units.
SELECT DISTINCT change_id, member_id, received_at,
    [left(c.last_name, n) FOR n IN range(51)
     IF length(regexp_replace(left(c.last_name, n), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 50
    ][-1] AS last_name,
    [left(c.telephone_number, n) FOR n IN range(21)
     IF length(regexp_replace(left(c.telephone_number, n), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 20
    ][-1] AS telephone_number
FROM member_changes c
WHERE change_kind = 'update' AND c.last_name IS NOT NULL
