WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY is_item, node) AS degree
    FROM (
        SELECT true AS is_item, item_id AS node, member_id AS neighbour FROM loans
        UNION
        SELECT false, member_id, item_id FROM loans
    )
), scores (iteration, is_item, node, neighbours, score) AS (
    SELECT DISTINCT 0, is_item, node, degree, 1::DOUBLE FROM edges
    UNION ALL
    SELECT iteration + 1, NOT is_item, neighbour, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (is_item, node)
    WHERE iteration < 20
    GROUP BY iteration, is_item, neighbour
)
SELECT node AS item_id, neighbours AS borrowers, score FROM scores WHERE iteration = 20 AND is_item
