WITH audited AS (
    SELECT audit_name, unnest(table_names) AS table_name FROM (VALUES
        ('check_not_null', ['member_applications', 'catalogue_intake', 'checkouts', 'fine_postings']),
        ('check_lengths', ['member_applications', 'member_changes', 'catalogue_intake', 'fine_postings']),
        ('check_primary_key', ['members', 'catalogue', 'loans', 'fine_repayments', 'archived_members',
                               'member_applications', 'member_changes', 'catalogue_intake', 'checkouts',
                               'item_returns', 'fine_postings']),
        ('check_unique_email', ['members', 'archived_members']),
        ('check_email_format', ['members', 'archived_members', 'member_applications']),
        ('check_foreign_keys', ['loans', 'checkouts', 'fine_repayments', 'fine_postings'])
    ) AS audits (audit_name, table_names)
), found (audit_name, table_name, finding) AS (
    SELECT 'check_not_null', table_name, 1 FROM {{check_not_null}}
    UNION ALL SELECT 'check_lengths', table_name, 1 FROM {{check_lengths}}
    UNION ALL SELECT 'check_primary_key', table_name, 1 FROM {{check_primary_key}}
    UNION ALL SELECT 'check_unique_email', target_table, 1 FROM {{check_unique_email}}
    UNION ALL SELECT 'check_email_format', table_name, 1 FROM {{check_email_format}}
    UNION ALL SELECT 'check_foreign_keys', table_name, 1 FROM {{check_foreign_keys}}
)
SELECT audit_name, table_name, count(finding) AS findings, count(finding) = 0 AS passed
FROM audited LEFT JOIN found USING (audit_name, table_name)
GROUP BY ALL
