-- Every intake row with its converted values and its outcome. A wide character counts as two units.
WITH converted AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(year_of_publication, ' *[+-]?[0-9]+ *')
             THEN try_cast(year_of_publication AS INTEGER) END AS typed_year,
        CASE WHEN regexp_full_match(added_date, ' *\d{4}-\d\d-\d\d *') AND added_date NOT LIKE '%0000-%'
             THEN try_cast(added_date AS DATE) END AS typed_added,
        CASE WHEN regexp_full_match(lost_or_removed_date, ' *\d{4}-\d\d-\d\d *')
                  AND lost_or_removed_date NOT LIKE '%0000-%'
             THEN try_cast(lost_or_removed_date AS DATE) END AS typed_lost
    FROM catalogue_intake
), checked AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN year_of_publication IS NOT NULL AND typed_year IS NULL THEN 'year_of_publication' END,
        CASE WHEN added_date IS NOT NULL AND typed_added IS NULL THEN 'added_date' END,
        CASE WHEN lost_or_removed_date IS NOT NULL AND typed_lost IS NULL THEN 'lost_or_removed_date' END
    ), '') AS failed_columns,
    [length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))
     FOR text IN [item_title, item_type, author, isbn, current_status]] AS units
    FROM converted
)
SELECT *, CASE
    WHEN item_title IS NULL OR item_type IS NULL OR author IS NULL OR year_of_publication IS NULL
         OR added_date IS NULL OR current_status IS NULL THEN 'missing'
    WHEN failed_columns IS NOT NULL THEN 'bad_value'
    WHEN units[1] > 80 OR units[2] > 50 OR units[3] > 150 OR units[4] > 20 OR units[5] > 20 THEN 'too_long'
    ELSE 'accepted' END AS outcome
FROM checked
