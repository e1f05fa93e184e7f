WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY member_id ORDER BY due_date, loan_id) + 19) // 20 AS page
    FROM loans JOIN members USING (member_id) JOIN catalogue USING (item_id)
    WHERE return_date IS NULL AND due_date BETWEEN DATE '2023-04-06' AND DATE '2023-04-10'
)
SELECT member_id, email_address, page, count(*) AS loans_due, min(due_date) AS first_due_date,
       string_agg(item_title, ' | ' ORDER BY due_date, loan_id) AS titles
FROM numbered
GROUP BY ALL
