SELECT *, nullif(greatest(coalesce(return_date, DATE '2023-04-05') - due_date, 0), 0)::INTEGER AS overdue_days,
       (overdue_days * 0.10)::DECIMAL(19, 4) AS overdue_amount
FROM loans
