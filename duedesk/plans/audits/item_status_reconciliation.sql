SELECT item_id, current_status,
       CASE WHEN bool_or(due_date < DATE '2023-04-05') THEN 'Overdue'
            WHEN count(loan_id) > 0 THEN 'On Loan'
            ELSE 'Available' END AS expected_status,
       count(loan_id) AS open_loans
FROM catalogue LEFT JOIN (SELECT * FROM loans WHERE return_date IS NULL) USING (item_id)
WHERE lower(rtrim(current_status, ' ')) IN ('available', 'on loan', 'overdue')
GROUP BY item_id, current_status
HAVING lower(rtrim(current_status, ' ')) <> lower(expected_status)
