-- After a night, a loan has been charged the larger of its stored fines and its highest assessment so far.
WITH assessed AS (
    SELECT run_date, loan_id,
           (SELECT coalesce(sum(fine_owed), 0) FROM fine_repayments f WHERE f.loan_id = loans.loan_id) AS stored,
           nullif(greatest(coalesce(return_date, run_date) - due_date, 0), 0) * 0.10 AS amount
    FROM loans, (VALUES (DATE '2023-04-05'), (DATE '2023-04-06'), (DATE '2023-04-12')) nights (run_date)
), billed AS (
    SELECT *, greatest(stored, lag(amount) OVER (PARTITION BY loan_id ORDER BY run_date)) AS charged FROM assessed
)
SELECT (SELECT coalesce(max(fine_id), 0) FROM fine_repayments)
           + row_number() OVER (ORDER BY run_date, loan_id) AS fine_id,
       run_date, loan_id, (amount - charged)::DECIMAL(19, 4) AS fine_owed
FROM billed
WHERE amount > charged
