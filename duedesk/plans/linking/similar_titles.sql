WITH titles AS (
    SELECT list_sort(list_distinct(regexp_extract_all(lower(item_title), '[\p{L}\p{Nd}]+'))) AS words,
           min(item_id) AS item_id
    FROM catalogue GROUP BY words
), title_words AS (
    SELECT item_id, length(words) AS size, unnest(words) AS word FROM titles
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM title_words a JOIN title_words b ON a.word = b.word AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
