WITH fines AS (
    SELECT loan_id, fine_owed, amount_repaid, false AS added FROM fine_repayments
    UNION ALL
    SELECT loan_id, fine_owed, amount_repaid, true FROM {{record_repayments}} WHERE outcome = 'accepted'
)
SELECT date_trunc('month', loan_date)::DATE AS loan_month,
       count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       sum(fine_owed)::DECIMAL(19, 4) AS fines_owed,
       sum(fine_owed - coalesce(amount_repaid, 0))::DECIMAL(19, 4) AS outstanding
FROM fines JOIN loans USING (loan_id) JOIN catalogue USING (item_id)
GROUP BY ALL
