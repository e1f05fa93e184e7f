SELECT member_id, count(DISTINCT loan_id) AS loan_count, count(DISTINCT item_id) AS distinct_items,
       count(DISTINCT loan_id) FILTER (return_date IS NULL) AS open_loans,
       count(DISTINCT loan_id) FILTER (return_date IS NULL AND due_date < DATE '2023-04-05') AS overdue_loans,
       count(DISTINCT loan_id) FILTER (return_date > due_date) AS late_returns,
       max(loan_date) AS last_loan_date,
       coalesce(sum(fine_owed), 0)::DECIMAL(19, 4) AS fines_owed,
       coalesce(sum(amount_repaid), 0)::DECIMAL(19, 4) AS fines_repaid,
       (fines_owed - fines_repaid)::DECIMAL(19, 4) AS balance
FROM members LEFT JOIN loans USING (member_id) LEFT JOIN fine_repayments USING (loan_id)
GROUP BY member_id
