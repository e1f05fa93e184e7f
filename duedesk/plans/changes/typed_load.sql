SELECT intake_id, typed_year AS year_of_publication, typed_added AS added_date,
       typed_lost AS lost_or_removed_date, failed_columns
FROM {{converted_intake}}
