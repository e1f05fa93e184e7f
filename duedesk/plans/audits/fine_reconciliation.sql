WITH compared AS (
    SELECT loan_id,
           (0.10 * greatest(coalesce(return_date, DATE '2023-04-05') - due_date, 0))::DECIMAL(19, 4) AS assessed,
           coalesce(sum(fine_owed), 0)::DECIMAL(19, 4) AS charged, count(fine_id) AS fine_rows
    FROM loans LEFT JOIN fine_repayments USING (loan_id)
    GROUP BY ALL
)
SELECT *, (charged - assessed)::DECIMAL(19, 4) AS difference,
       CASE WHEN fine_rows = 0 THEN 'not_charged'
            WHEN assessed = 0 THEN 'not_late'
            WHEN charged < assessed THEN 'undercharged'
            ELSE 'overcharged' END AS finding
FROM compared
WHERE charged <> assessed
