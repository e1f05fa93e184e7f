WITH entries AS (
    SELECT fine_id, 'charge' AS entry_kind, member_id, due_date AS entry_date, fine_owed AS amount
    FROM fine_repayments JOIN loans USING (loan_id)
    UNION ALL
    SELECT fine_id, 'repayment', member_id, coalesce(date_of_repayment::DATE, due_date), -amount_repaid
    FROM fine_repayments JOIN loans USING (loan_id)
    WHERE amount_repaid IS NOT NULL
)
SELECT *, (sum(amount) OVER (
    PARTITION BY member_id ORDER BY entry_date, entry_kind = 'repayment', fine_id
))::DECIMAL(19, 4) AS running_balance
FROM entries
