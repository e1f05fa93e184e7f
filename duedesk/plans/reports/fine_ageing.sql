SELECT lower(rtrim(members.city, ' ')) AS city,
       CASE WHEN DATE '2023-04-05' - due_date <= 30 THEN '0-30'
            WHEN DATE '2023-04-05' - due_date <= 90 THEN '31-90'
            WHEN DATE '2023-04-05' - due_date <= 365 THEN '91-365'
            ELSE '366+' END AS age_band,
       count(*) AS fine_count, count(DISTINCT member_id) AS debtors,
       sum(fine_owed - coalesce(amount_repaid, 0))::DECIMAL(19, 4) AS outstanding
FROM fine_repayments JOIN loans USING (loan_id) LEFT JOIN members USING (member_id)
WHERE fine_owed > coalesce(amount_repaid, 0)
GROUP BY 1, 2
