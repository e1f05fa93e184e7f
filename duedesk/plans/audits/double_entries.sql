SELECT 'loans' AS table_name, loan_id AS row_key, min(loan_id) OVER alike AS first_key, count(*) OVER alike AS copies
FROM loans
WINDOW alike AS (PARTITION BY member_id, item_id, loan_date, due_date, return_date)
QUALIFY row_key > first_key
UNION ALL
SELECT 'fine_repayments', fine_id, min(fine_id) OVER alike AS first_key, count(*) OVER alike
FROM fine_repayments
WINDOW alike AS (PARTITION BY loan_id, fine_owed, amount_repaid, date_of_repayment, repayment_method)
QUALIFY fine_id > first_key
