SELECT fine_id, loan_id, fine_owed, amount_repaid,
       (fine_owed - coalesce(amount_repaid, 0))::DECIMAL(19, 4) AS outstanding_balance
FROM fine_repayments
