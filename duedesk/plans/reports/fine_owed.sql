SELECT loan_id, due_date, (0.10 * greatest(DATE '2023-04-05' - due_date, 0))::DECIMAL(19, 4) AS fine_owed
FROM loans
