WITH bad_loans AS (
    SELECT loan_id, CASE
        WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
        WHEN item_id NOT IN (SELECT item_id FROM catalogue) THEN 'unknown_item' END AS reason
    FROM loans
    WHERE reason IS NOT NULL
)
SELECT 'loans' AS table_name, loan_id AS row_key, reason FROM bad_loans
UNION ALL
SELECT 'fine_repayments', fine_id, CASE
    WHEN loan_id NOT IN (SELECT loan_id FROM loans) THEN 'unknown_loan'
    WHEN loan_id IN (SELECT loan_id FROM bad_loans) THEN 'loan_quarantined' END AS reason
FROM fine_repayments
WHERE reason IS NOT NULL
