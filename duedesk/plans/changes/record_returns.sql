WITH last_calls AS (
    SELECT * FROM item_returns QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY return_id DESC) = 1
)
SELECT loan_id, l.item_id, l.return_date AS old_return_date,
       CASE WHEN return_id IS NULL THEN l.return_date ELSE r.return_date END AS return_date, return_id
FROM loans l LEFT JOIN last_calls r ON r.item_id = l.item_id
