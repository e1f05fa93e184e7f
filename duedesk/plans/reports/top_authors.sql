WITH credits AS (
    SELECT DISTINCT item_id, trim(lower(unnest(regexp_split_to_array(author, '[,&]'))), ' ') AS author_name
    FROM catalogue
), per_author AS (
    SELECT year(loan_date)::INTEGER AS loan_year, author_name,
           count(*) AS loan_count, count(DISTINCT item_id) AS item_count
    FROM loans JOIN credits USING (item_id)
    WHERE author_name <> ''
    GROUP BY ALL
)
SELECT loan_year,
       (row_number() OVER (PARTITION BY loan_year ORDER BY loan_count DESC, author_name))::INTEGER AS place,
       author_name, loan_count, item_count
FROM per_author
QUALIFY place <= 20
