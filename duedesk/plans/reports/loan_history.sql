SELECT loan_id, item_id, item_type, item_title, loan_date, due_date, fine_owed, amount_repaid,
       date_of_repayment, repayment_method,
       (fine_owed - coalesce(amount_repaid, 0))::DECIMAL(19, 4) AS outstanding_balance
FROM fine_repayments JOIN loans USING (loan_id) JOIN catalogue USING (item_id)
ORDER BY loan_id
