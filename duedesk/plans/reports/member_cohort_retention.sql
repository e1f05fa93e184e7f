WITH cohorts AS (
    SELECT member_id, date_trunc('month', membership_start_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', membership_start_date)) AS cohort_size
    FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, loan_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT member_id) AS active_members, active_members / cohort_size AS retention
FROM cohorts JOIN loans USING (member_id)
WHERE loan_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
