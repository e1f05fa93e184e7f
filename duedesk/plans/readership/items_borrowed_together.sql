WITH borrowed AS (
    SELECT item_id, member_id, count(*) OVER (PARTITION BY item_id) AS borrowers
    FROM (SELECT DISTINCT item_id, member_id FROM loans)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared_borrowers,
       count(*) / (a.borrowers + b.borrowers - count(*)) AS similarity
FROM borrowed a JOIN borrowed b ON a.member_id = b.member_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.borrowers, b.borrowers
HAVING count(*) >= 5
