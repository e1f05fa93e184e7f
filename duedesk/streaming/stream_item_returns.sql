WITH called AS (
    SELECT item_id, count(DISTINCT return_id) AS calls FROM item_returns GROUP BY ALL
), updated AS (
    SELECT item_id, count(*) AS loans_updated, max(return_date) AS return_date FROM {{record_returns}} GROUP BY ALL
)
SELECT item_id, calls, coalesce(loans_updated, 0) AS loans_updated, return_date, new_status AS current_status
FROM called JOIN {{release_returned_items}} USING (item_id) LEFT JOIN updated USING (item_id)
