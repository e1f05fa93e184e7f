SELECT loan_id, due_date, (DATE '2023-04-05' - due_date)::INTEGER AS overdue_days FROM loans
