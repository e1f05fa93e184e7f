SELECT m.member_id,
       CASE WHEN change_id IS NULL THEN m.last_name ELSE u.last_name END AS last_name,
       CASE WHEN change_id IS NULL THEN m.telephone_number ELSE u.telephone_number END AS telephone_number,
       count(change_id) OVER (PARTITION BY m.member_id) AS updates_applied,
       change_id AS last_change_id
FROM members m LEFT JOIN {{valid_member_updates}} u ON u.member_id = m.member_id
QUALIFY row_number() OVER (PARTITION BY m.member_id ORDER BY change_id DESC) = 1
