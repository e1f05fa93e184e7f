SELECT item_id, item_title, count(loan_id) AS loan_count, max(loan_date) AS last_loan_date,
       (DATE '2023-04-05' - coalesce(max(loan_date), added_date))::INTEGER AS idle_days
FROM catalogue LEFT JOIN loans USING (item_id)
WHERE lower(rtrim(current_status, ' ')) = 'available' AND added_date < DATE '2021-04-05'
  AND item_id NOT IN (SELECT item_id FROM loans WHERE loan_date >= DATE '2021-04-05' OR return_date IS NULL)
GROUP BY item_id, item_title, added_date
