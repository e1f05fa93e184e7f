WITH states AS (
    SELECT member_id, last_name, telephone_number FROM members
    UNION ALL BY NAME
    SELECT * FROM {{valid_member_updates}} SEMI JOIN members USING (member_id)
), versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY member_id ORDER BY change_id NULLS FIRST)
    QUALIFY change_id IS NULL
         OR last_name IS DISTINCT FROM lag(last_name) OVER w
         OR telephone_number IS DISTINCT FROM lag(telephone_number) OVER w
)
SELECT member_id, (row_number() OVER w)::INTEGER AS version_number, last_name, telephone_number, change_id,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY member_id ORDER BY change_id NULLS FIRST)
