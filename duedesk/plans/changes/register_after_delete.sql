WITH remaining AS MATERIALIZED (
    SELECT * FROM members ANTI JOIN {{deleted_members}} USING (member_id)
), judged AS (
    WITH members AS (SELECT * FROM remaining) SELECT application_id, outcome FROM {{application_outcomes}}
)
SELECT application_id, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT coalesce(max(member_id), 0) FROM members)
            + row_number() OVER (PARTITION BY outcome ORDER BY application_id) END AS member_id
FROM judged
