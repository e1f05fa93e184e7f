SELECT lower(left(search_text, 20)) AS search_key, count(DISTINCT request_id) AS estimated_requests
FROM desk_requests
WHERE request_kind = 'title' AND search_text IS NOT NULL
GROUP BY search_key
QUALIFY 100 * estimated_requests >= sum(count(DISTINCT request_id)) OVER ()
