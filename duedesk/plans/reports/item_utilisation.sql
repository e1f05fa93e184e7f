-- Lists every single day that each item was out.
WITH stock AS (
    SELECT item_id, added_date, least(lost_or_removed_date, DATE '2023-04-05') AS until FROM catalogue
), out_days AS (
    SELECT DISTINCT item_id,
           unnest(range(greatest(loan_date, added_date) - added_date, least(return_date, until) - added_date)) AS day
    FROM stock JOIN loans USING (item_id)
), spells AS (
    SELECT item_id, count(*) AS days
    FROM (SELECT item_id, day - row_number() OVER (PARTITION BY item_id ORDER BY day) AS spell FROM out_days)
    GROUP BY item_id, spell
)
SELECT item_id, greatest(until - added_date, 0)::INTEGER AS stock_days,
       coalesce(sum(days), 0)::INTEGER AS days_out, coalesce(max(days), 0)::INTEGER AS longest_spell,
       days_out / nullif(stock_days, 0) AS utilisation
FROM stock LEFT JOIN spells USING (item_id)
GROUP BY item_id, stock_days
