SELECT fine_id, loan_id, fine_owed, amount_repaid, date_of_repayment, repayment_method
FROM fine_repayments
