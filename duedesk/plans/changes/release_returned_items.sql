-- Pairs every call with every loan of its item, to find the date that the loan held just before the call.
WITH calls AS (
    SELECT *, row_number() OVER w AS call_number, lag(return_date) OVER w AS date_of_call_before
    FROM (SELECT DISTINCT return_id, item_id, return_date FROM item_returns)
    WINDOW w AS (PARTITION BY item_id ORDER BY return_id)
), updates AS (
    SELECT item_id, calls.return_date AS new_date,
           CASE WHEN call_number = 1 THEN loans.return_date ELSE date_of_call_before END AS old_date
    FROM calls JOIN loans USING (item_id)
    WHERE calls.return_date > DATE '2023-01-01'
)
SELECT item_id, current_status AS old_status,
       CASE WHEN lower(rtrim(current_status, ' ')) IN ('on loan', 'overdue')
                 AND item_id IN (SELECT item_id FROM updates WHERE new_date <> old_date)
            THEN 'Available' ELSE current_status END AS new_status,
       CASE WHEN lower(rtrim(current_status, ' ')) IN ('on loan', 'overdue')
                 AND item_id IN (SELECT item_id FROM updates WHERE new_date IS DISTINCT FROM old_date)
            THEN 'Available' ELSE current_status END AS status_with_first_returns
FROM catalogue
