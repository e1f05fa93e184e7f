-- One row per member and statement, with the verdict on the member. Those already deleted count as archived.
WITH RECURSIVE people AS (
    SELECT *, lower(rtrim(email_address, ' ')) AS email, EXISTS (
        FROM archived_members a
        WHERE lower(rtrim(a.email_address, ' ')) IS NOT DISTINCT FROM lower(rtrim(m.email_address, ' '))
    ) AS in_export
    FROM members m
), states AS (
    SELECT 0 AS statement_number, member_id, NULL::VARCHAR AS outcome, false AS gone FROM people
    UNION ALL
    SELECT number, member_id,
           CASE WHEN conflicts THEN 'archive_conflict'
                WHEN matched AND bool_or(conflicts) OVER () THEN 'rolled_back'
                WHEN matched THEN 'deleted' END,
           gone OR matched AND NOT bool_or(conflicts) OVER ()
    FROM (
        SELECT *, matched AND (archived OR count_if(matched) OVER (PARTITION BY email) > 1) AS conflicts
        FROM (
            SELECT *, NOT gone AND coalesce(CASE number
                WHEN 1 THEN lower(rtrim(last_name, ' ')) = 'quonorva'
                WHEN 2 THEN membership_end_date < DATE '2023-04-05'
                ELSE membership_end_date < DATE '2023-04-05' AND email IS NOT NULL AND NOT archived
            END, false) AS matched
            FROM (
                SELECT *, statement_number + 1 AS number,
                       in_export OR bool_or(gone) OVER (PARTITION BY email) AS archived
                FROM states JOIN people USING (member_id)
                WHERE statement_number < 3
            )
        )
    )
), losses AS (
    SELECT member_id, 'deleted' AS outcome, count(DISTINCT loan_id) AS n_loans, count(fine_id) AS n_fines
    FROM loans LEFT JOIN fine_repayments USING (loan_id)
    GROUP BY member_id
)
SELECT statement_number, member_id, outcome,
       coalesce(n_loans, 0) AS loans_removed, coalesce(n_fines, 0) AS fines_removed,
       CASE WHEN outcome = 'deleted' THEN (SELECT coalesce(max(member_id), 0) FROM archived_members)
            + row_number() OVER (PARTITION BY outcome ORDER BY statement_number, member_id) END AS archive_id
FROM states LEFT JOIN losses USING (member_id, outcome)
WHERE outcome IS NOT NULL
