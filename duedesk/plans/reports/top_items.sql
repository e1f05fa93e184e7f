WITH per_item AS (
    SELECT year(loan_date)::INTEGER AS loan_year, lower(rtrim(item_type, ' ')) AS item_type, item_id, item_title,
           count(*) AS loan_count, count(DISTINCT member_id) AS borrowers
    FROM loans JOIN catalogue USING (item_id)
    GROUP BY ALL
)
SELECT loan_year, item_type,
       (row_number() OVER (
           PARTITION BY loan_year, item_type ORDER BY loan_count DESC, borrowers DESC, item_id
       ))::INTEGER AS place,
       item_id, item_title, loan_count, borrowers
FROM per_item
QUALIFY place <= 10
