WITH judged AS (
    SELECT DISTINCT *, CASE
        WHEN loan_id IS NULL OR fine_owed IS NULL THEN 'missing'
        WHEN length(regexp_replace(repayment_method, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 6 THEN 'too_long'
        WHEN loan_id NOT IN (SELECT loan_id FROM loans) THEN 'unknown_loan'
        ELSE 'accepted' END AS outcome
    FROM fine_postings
)
SELECT posting_id, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT coalesce(max(fine_id), 0) FROM fine_repayments)
            + row_number() OVER (PARTITION BY outcome ORDER BY posting_id) END AS fine_id,
       loan_id, fine_owed, amount_repaid,
       CASE WHEN outcome = 'accepted'
            THEN fine_owed - coalesce(amount_repaid, 0) END::DECIMAL(19, 4) AS outstanding_balance,
       CASE WHEN outcome = 'accepted' AND amount_repaid IS NOT NULL
            THEN TIMESTAMP '2023-04-05 12:00:00' END AS date_of_repayment,
       repayment_method
FROM judged
