WITH totals AS (
    SELECT loan_id, sum(fine_owed) AS owed, sum(amount_repaid) AS repaid FROM fine_repayments GROUP BY ALL
)
SELECT loan_id, member_id, last_name, item_title, loan_date, return_date,
       row_number() OVER w AS loan_number,
       (loan_date - lag(loan_date) OVER w)::INTEGER AS days_since_previous,
       coalesce(owed, 0)::DECIMAL(19, 4) AS fines_owed,
       (coalesce(owed, 0) - coalesce(repaid, 0))::DECIMAL(19, 4) AS fines_outstanding
FROM loans LEFT JOIN members USING (member_id) LEFT JOIN catalogue USING (item_id) LEFT JOIN totals USING (loan_id)
WINDOW w AS (PARTITION BY member_id ORDER BY loan_date, loan_id)
