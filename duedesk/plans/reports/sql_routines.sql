SELECT loan_id, item_title,
       (SELECT count(*) FROM fine_repayments f WHERE f.loan_id = l.loan_id) AS history_rows,
       (SELECT count(*) FROM loans same_day WHERE same_day.loan_date = l.loan_date) AS loans_that_day,
       (DATE '2023-04-05' - due_date)::INTEGER AS overdue_days,
       (0.10 * greatest(DATE '2023-04-05' - due_date, 0))::DECIMAL(19, 4) AS fine_today
FROM loans l JOIN catalogue USING (item_id)
WHERE contains(lower(item_title), 'the ') AND loan_id IN (SELECT loan_id FROM fine_repayments)
