SELECT member_id, email_address, count(*) AS loans_due, min(due_date) AS first_due_date,
       string_agg(item_title, ' | ' ORDER BY due_date, loan_id) AS titles
FROM loans JOIN members USING (member_id) JOIN catalogue USING (item_id)
WHERE return_date IS NULL AND due_date BETWEEN DATE '2023-04-06' AND DATE '2023-04-10'
GROUP BY ALL
