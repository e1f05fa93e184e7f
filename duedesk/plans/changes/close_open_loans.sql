SELECT loan_id, l.item_id, return_id, r.return_date,
       nullif(greatest(coalesce(r.return_date, DATE '2023-04-05') - due_date, 0), 0)::INTEGER AS overdue_days,
       (overdue_days * 0.10)::DECIMAL(19, 4) AS overdue_amount
FROM loans l LEFT JOIN item_returns r ON r.item_id = l.item_id AND r.return_date >= l.loan_date
WHERE l.return_date IS NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY r.return_date, return_id) = 1
