SELECT *, return_date IS NULL AS still_out
FROM loans
WHERE due_date::TIMESTAMP > TIMESTAMP '2023-04-05 12:00:00' AND due_date::TIMESTAMP < TIMESTAMP '2023-04-10 12:00:00'
