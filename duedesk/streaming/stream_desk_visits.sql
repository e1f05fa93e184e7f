WITH gaps AS (
    SELECT *, entered_at > INTERVAL 30 MINUTE
        + lag(entered_at) OVER (PARTITION BY member_id ORDER BY entered_at, checkout_id) AS after_gap
    FROM (SELECT DISTINCT checkout_id, member_id, entered_at FROM checkouts WHERE member_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY member_id ORDER BY entered_at, checkout_id) AS visit
    FROM gaps
)
SELECT member_id, min(entered_at) AS visit_start, max(entered_at) AS visit_end, count(*) AS checkout_count
FROM numbered
GROUP BY member_id, visit
