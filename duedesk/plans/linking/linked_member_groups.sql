WITH RECURSIVE phones AS (
    SELECT member_id, regexp_replace(telephone_number, '[^0-9]', '', 'g') AS digits FROM members
), links AS (
    SELECT member_id, [lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), date_of_birth::VARCHAR] AS link
    FROM members
    UNION ALL
    SELECT member_id, [digits] FROM phones WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
), reachable (member_id, other) AS (
    SELECT member_id, member_id FROM members
    UNION
    SELECT r.member_id, far.member_id
    FROM reachable r JOIN links near ON near.member_id = r.other JOIN links far ON far.link = near.link
)
SELECT member_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
