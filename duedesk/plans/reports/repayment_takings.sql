WITH per_day AS (
    SELECT date_of_repayment::DATE AS repayment_day, lower(rtrim(repayment_method, ' ')) AS method,
           count(*) AS payments, sum(amount_repaid)::DECIMAL(19, 4) AS takings
    FROM fine_repayments
    WHERE amount_repaid IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(takings) FROM per_day earlier
    WHERE earlier.method IS NOT DISTINCT FROM d.method
      AND earlier.repayment_day BETWEEN date_trunc('month', d.repayment_day) AND d.repayment_day
)::DECIMAL(19, 4) AS month_to_date
FROM per_day d
