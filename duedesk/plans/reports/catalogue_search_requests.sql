-- Each pattern is cut into tokens, each token is translated alone, and every title is tried.
WITH texts AS (
    SELECT DISTINCT search_text FROM desk_requests WHERE request_kind = 'title' AND search_text IS NOT NULL
), regexes AS (
    SELECT search_text, '(?s)' || coalesce(array_to_string([
        CASE
            WHEN token = '%' THEN '.*'
            WHEN token = '_' THEN '.'
            WHEN token IN ('[', '[]', '[^]') THEN '\b\B'
            WHEN length(token) = 1 THEN printf('\x{%x}', unicode(token))
            -- No lower-cased title holds an A, which keeps a class of only reversed ranges valid.
            ELSE regexp_extract(token, '^\[\^?') || 'A' || array_to_string([
                CASE WHEN unicode(part[1]) <= unicode(part[-1])
                     THEN printf('\x{%x}-\x{%x}', unicode(part[1]), unicode(part[-1])) ELSE '' END
                FOR part IN regexp_extract_all(regexp_extract(token, '(?s)^\[\^?(.*)\]$', 1), '(?s).-.|.')
            ], '') || ']'
        END
        FOR token IN regexp_extract_all(lower(left(search_text, 20)), '(?s)\[[^\]]*\]|.')
    ], ''), '') AS regex
    FROM texts
), matches AS (
    SELECT search_text, item_id, item_title, year_of_publication,
           row_number() OVER (PARTITION BY search_text ORDER BY year_of_publication DESC, item_id) AS place,
           count(*) OVER (PARTITION BY search_text) AS match_count
    FROM regexes JOIN catalogue ON CASE
        WHEN regexp_matches(search_text, '[%_\[]') THEN regexp_matches(lower(item_title), regex)
        ELSE contains(lower(item_title), lower(left(search_text, 20))) END
    QUALIFY place <= 10
)
SELECT search_text, coalesce(place, 0)::INTEGER AS place, coalesce(match_count, 0) AS match_count,
       item_id, item_title, year_of_publication
FROM texts LEFT JOIN matches USING (search_text)
