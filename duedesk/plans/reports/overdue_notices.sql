SELECT member_id, email_address, telephone_number,
       count(*) OVER (PARTITION BY member_id) AS overdue_loans,
       (0.10 * (sum(DATE '2023-04-05' - due_date) OVER (PARTITION BY member_id))::BIGINT)::DECIMAL(19, 4)
           AS accrued_fine,
       loan_id AS oldest_loan_id, (DATE '2023-04-05' - due_date)::INTEGER AS oldest_days, item_title AS oldest_title
FROM loans JOIN members USING (member_id) LEFT JOIN catalogue USING (item_id)
WHERE return_date IS NULL AND due_date < DATE '2023-04-05'
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY due_date, loan_id) = 1
