SELECT c.item_id, lost_or_removed_date, loan_id, member_id, loan_date,
       CASE WHEN loan_id IS NOT NULL THEN return_date IS NULL END AS never_returned, email_address
FROM catalogue c
LEFT JOIN loans l ON l.item_id = c.item_id AND loan_date <= coalesce(lost_or_removed_date, DATE '2023-04-05')
LEFT JOIN members USING (member_id)
WHERE lower(rtrim(current_status, ' ')) = 'lost'
QUALIFY row_number() OVER (PARTITION BY c.item_id ORDER BY loan_date DESC, loan_id DESC) = 1
