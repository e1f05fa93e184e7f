WITH valid AS (
    SELECT intake_id, item_id, item_title, item_type, author, typed_year AS year_of_publication, isbn,
           typed_added AS added_date, current_status, typed_lost AS lost_or_removed_date
    FROM {{converted_intake}}
    WHERE outcome = 'accepted'
), updated AS (
    (SELECT * EXCLUDE (intake_id) FROM valid SEMI JOIN catalogue USING (item_id)
     QUALIFY intake_id = max(intake_id) OVER (PARTITION BY item_id))
    EXCEPT
    SELECT * FROM catalogue
)
SELECT *, 'unchanged' AS merge_action FROM catalogue ANTI JOIN updated USING (item_id)
UNION ALL
SELECT *, 'updated' FROM updated
UNION ALL
SELECT (SELECT coalesce(max(item_id), 0) FROM catalogue) + row_number() OVER (ORDER BY intake_id),
       * EXCLUDE (intake_id, item_id), 'inserted'
FROM valid
WHERE item_id IS NULL
