WITH gone AS (SELECT member_id FROM {{deleted_members}})
SELECT 'members' AS table_name, member_id AS row_key, member_id FROM gone
UNION ALL
SELECT 'loans', loan_id, member_id FROM gone JOIN loans USING (member_id)
UNION ALL
SELECT 'fine_repayments', fine_id, member_id FROM gone JOIN loans USING (member_id) JOIN fine_repayments USING (loan_id)
