WITH balances AS (
    SELECT loan_id, outstanding_balance FROM {{outstanding_balances}}
    UNION ALL BY NAME
    SELECT loan_id, outstanding_balance, posting_id FROM {{record_repayments}} WHERE outcome = 'accepted'
)
SELECT member_id,
       coalesce(sum(outstanding_balance) FILTER (posting_id IS NULL), 0)::DECIMAL(19, 4) AS opening_balance,
       count(posting_id) AS postings, sum(outstanding_balance)::DECIMAL(19, 4) AS balance
FROM balances JOIN loans USING (loan_id)
GROUP BY ALL
