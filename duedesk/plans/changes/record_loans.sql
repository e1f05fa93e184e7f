WITH judged AS (
    SELECT DISTINCT *, coalesce(return_date, DATE '2023-04-05') - due_date AS days, CASE
        WHEN member_id IS NULL OR item_id IS NULL OR loan_date IS NULL OR due_date IS NULL THEN 'missing'
        WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
        WHEN item_id NOT IN (SELECT item_id FROM catalogue) THEN 'unknown_item'
        ELSE 'accepted' END AS outcome
    FROM checkouts
)
SELECT checkout_id, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT coalesce(max(loan_id), 0) FROM loans)
            + row_number() OVER (PARTITION BY outcome ORDER BY checkout_id) END AS loan_id,
       member_id, item_id, loan_date, due_date, return_date,
       CASE WHEN outcome = 'accepted' AND days > 0 THEN days END::INTEGER AS overdue_days,
       (overdue_days * 0.10)::DECIMAL(19, 4) AS overdue_amount
FROM judged
