SELECT l.loan_id, l.item_id, l.loan_date, count(*) AS earlier_still_out
FROM loans l JOIN loans earlier ON earlier.item_id = l.item_id
WHERE (earlier.loan_date, earlier.loan_id) < (l.loan_date, l.loan_id)
  AND (earlier.return_date IS NULL OR earlier.return_date > l.loan_date)
GROUP BY ALL
