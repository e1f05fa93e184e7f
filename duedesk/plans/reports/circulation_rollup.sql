WITH described AS (
    SELECT member_id, year(loan_date)::INTEGER AS loan_year, lower(rtrim(item_type, ' ')) AS item_type,
           lower(rtrim(city, ' ')) AS city, greatest(coalesce(return_date, DATE '2023-04-05') - due_date, 0) AS days
    FROM loans LEFT JOIN catalogue USING (item_id) LEFT JOIN members USING (member_id)
)
SELECT (3 - grouping(loan_year) - grouping(item_type) - grouping(city))::INTEGER AS depth,
       loan_year, item_type, city, count(*) AS loan_count, count(DISTINCT member_id) AS borrowers,
       count(*) FILTER (days > 0) AS late_loans, (0.10 * sum(days)::BIGINT)::DECIMAL(19, 4) AS assessed_fines
FROM described
GROUP BY ROLLUP (loan_year, item_type, city)
HAVING count(*) > 0
