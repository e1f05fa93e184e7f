SELECT checkout_id, c.item_id, return_id, r.return_date, r.return_date > due_date AS was_late
FROM checkouts c
LEFT JOIN (SELECT * FROM item_returns WHERE return_date IS NOT NULL) r
       ON r.item_id = c.item_id AND r.entered_at BETWEEN c.entered_at AND c.entered_at + INTERVAL 28 DAY
WHERE c.item_id IS NOT NULL AND c.return_date IS NULL
QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY r.entered_at, return_id) = 1
