-- The true counts that approx_active_borrowers estimates.
WITH borrowing AS (
    SELECT date_trunc('month', loan_date)::DATE AS loan_month, lower(rtrim(item_type, ' ')) AS item_type, member_id
    FROM loans JOIN catalogue USING (item_id)
), monthly AS (
    SELECT loan_month, item_type, count(*) AS loan_count, count(DISTINCT member_id) AS borrowers
    FROM borrowing GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT member_id) FROM borrowing b
    WHERE b.item_type = m.item_type AND b.loan_month BETWEEN m.loan_month - INTERVAL 11 MONTH AND m.loan_month
) AS borrowers_12m
FROM monthly m
