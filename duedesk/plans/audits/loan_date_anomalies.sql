WITH gaps AS (
    SELECT loan_id,
           loan_date - due_date AS due_before_loan,
           loan_date - return_date AS returned_before_loan,
           membership_start_date - loan_date AS before_membership,
           loan_date - membership_end_date AS after_membership,
           added_date - loan_date AS before_added,
           loan_date - lost_or_removed_date AS after_withdrawal
    FROM loans LEFT JOIN members USING (member_id) LEFT JOIN catalogue USING (item_id)
)
SELECT loan_id, anomaly, days::INTEGER AS days_off
FROM gaps UNPIVOT (days FOR anomaly IN (COLUMNS(* EXCLUDE (loan_id))))
WHERE days > 0
