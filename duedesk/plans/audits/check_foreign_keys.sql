SELECT 'loans' AS table_name, 'member_id' AS column_name, loan_id AS row_key, member_id AS missing_key
FROM loans ANTI JOIN members USING (member_id)
UNION SELECT 'loans', 'item_id', loan_id, item_id FROM loans ANTI JOIN catalogue USING (item_id)
UNION SELECT 'fine_repayments', 'loan_id', fine_id, loan_id FROM fine_repayments ANTI JOIN loans USING (loan_id)
UNION SELECT 'checkouts', 'member_id', checkout_id, member_id
      FROM checkouts ANTI JOIN members USING (member_id) WHERE member_id IS NOT NULL
UNION SELECT 'checkouts', 'item_id', checkout_id, item_id
      FROM checkouts ANTI JOIN catalogue USING (item_id) WHERE item_id IS NOT NULL
UNION SELECT 'fine_postings', 'loan_id', posting_id, loan_id
      FROM fine_postings ANTI JOIN loans USING (loan_id) WHERE loan_id IS NOT NULL
