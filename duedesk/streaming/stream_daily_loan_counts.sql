SELECT loan_date, count(loan_id) AS stored_loans, count(DISTINCT checkout_id) AS new_checkouts,
       stored_loans + new_checkouts AS total_loans
FROM (SELECT loan_date, loan_id FROM loans UNION ALL BY NAME SELECT loan_date, checkout_id FROM checkouts)
WHERE loan_date IS NOT NULL
GROUP BY loan_date
