WITH ended AS (
    SELECT member_id, lower(rtrim(email_address, ' ')) AS email_key
    FROM members WHERE membership_end_date < DATE '2023-04-05'
), blocking AS (
    SELECT member_id, count(*) OVER (PARTITION BY email_key) > 1 OR EXISTS (
        SELECT 1 FROM archived_members WHERE lower(rtrim(email_address, ' ')) IS NOT DISTINCT FROM email_key
    ) AS blocks_delete
    FROM ended
)
SELECT member_id, count(DISTINCT loan_id) AS loans_lost,
       count(DISTINCT loan_id) FILTER (return_date IS NULL) AS open_loans_lost, count(fine_id) AS fines_lost,
       sum(greatest(fine_owed - coalesce(amount_repaid, 0), 0))::DECIMAL(19, 4) AS debt_lost, blocks_delete
FROM blocking LEFT JOIN loans USING (member_id) LEFT JOIN fine_repayments USING (loan_id)
GROUP BY ALL
