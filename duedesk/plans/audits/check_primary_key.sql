WITH keys (table_name, row_key) AS (
    SELECT 'members', member_id FROM members
    UNION ALL SELECT 'catalogue', item_id FROM catalogue
    UNION ALL SELECT 'loans', loan_id FROM loans
    UNION ALL SELECT 'fine_repayments', fine_id FROM fine_repayments
    UNION ALL SELECT 'archived_members', member_id FROM archived_members
    UNION ALL SELECT 'member_applications', application_id FROM member_applications
    UNION ALL SELECT 'member_changes', change_id FROM member_changes
    UNION ALL SELECT 'catalogue_intake', intake_id FROM catalogue_intake
    UNION ALL SELECT 'checkouts', checkout_id FROM checkouts
    UNION ALL SELECT 'item_returns', return_id FROM item_returns
    UNION ALL SELECT 'fine_postings', posting_id FROM fine_postings
)
SELECT table_name, row_key, count(*) AS row_count
FROM keys
GROUP BY table_name, row_key
HAVING count(*) > 1 OR row_key IS NULL
