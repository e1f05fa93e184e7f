WITH lengths AS (
    SELECT year(loan_date)::INTEGER AS loan_year, lower(rtrim(item_type, ' ')) AS item_type,
           count(*) AS returned_loans, list_sort(list((return_date - loan_date)::INTEGER)) AS days
    FROM loans JOIN catalogue USING (item_id)
    WHERE return_date >= loan_date
    GROUP BY ALL
)
SELECT loan_year, item_type, returned_loans,
       days[ceil(0.50 * returned_loans)::BIGINT] AS p50_days,
       days[ceil(0.90 * returned_loans)::BIGINT] AS p90_days,
       days[ceil(0.99 * returned_loans)::BIGINT] AS p99_days
FROM lengths
