WITH RECURSIVE links AS (
    SELECT item_id, [lower(rtrim(item_title, ' ')), lower(rtrim(author, ' '))] AS link FROM catalogue
    UNION ALL
    SELECT item_id, [lower(regexp_replace(isbn, '[- ]', '', 'g'))] AS link FROM catalogue WHERE length(link[1]) >= 10
), reachable (item_id, other) AS (
    SELECT item_id, item_id FROM catalogue
    UNION
    SELECT r.item_id, far.item_id
    FROM reachable r JOIN links near ON near.item_id = r.other JOIN links far ON far.link = near.link
)
SELECT item_id, min(other) AS work_id, count(*) AS work_items, coalesce(sum(loan_count), 0)::BIGINT AS work_loans
FROM reachable LEFT JOIN (SELECT item_id AS other, count(*) AS loan_count FROM loans GROUP BY ALL) USING (other)
GROUP BY ALL
