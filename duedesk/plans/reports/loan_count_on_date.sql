SELECT count(*) FILTER (loan_date = DATE '2023-03-27') AS total_loans FROM loans
