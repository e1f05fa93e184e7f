SELECT DISTINCT request_id, on_date, (SELECT count(*) FROM loans WHERE loan_date = on_date) AS total_loans
FROM desk_requests
WHERE request_kind = 'date'
