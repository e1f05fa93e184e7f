SELECT intake_id, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT coalesce(max(item_id), 0) FROM catalogue)
            + row_number() OVER (PARTITION BY outcome ORDER BY intake_id) END AS item_id,
       item_title,
       CASE WHEN outcome = 'accepted' THEN typed_year END AS year_of_publication,
       CASE WHEN outcome = 'accepted' THEN typed_added END AS added_date
FROM {{converted_intake}} AS intake
WHERE intake.item_id IS NULL
