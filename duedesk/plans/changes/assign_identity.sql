SELECT loan_id, loan_date, row_number() OVER (ORDER BY loan_date, loan_id) AS new_loan_id
FROM loans
