-- What registration decides, without the hash, for which DuckDB has no function.
WITH cut AS (
    SELECT DISTINCT application_id, upper(salt) AS salt,
        [left(last_name, n) FOR n IN range(51)
         IF length(regexp_replace(left(last_name, n), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 50][-1] AS cut_name,
        [left(email_address, n) FOR n IN range(101)
         IF length(regexp_replace(left(email_address, n), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 100][-1] AS email,
        first_name IS NULL OR last_name IS NULL OR address_line1 IS NULL OR postcode IS NULL OR city IS NULL
            OR date_of_birth IS NULL OR username IS NULL OR password IS NULL OR salt IS NULL
            OR membership_start_date IS NULL AS incomplete
    FROM member_applications
), checked AS (
    SELECT *, lower(rtrim(email, ' ')) AS email_key,
           CASE WHEN incomplete THEN 'missing' WHEN email NOT LIKE '%_@_%._%' THEN 'bad_email' END AS flaw
    FROM cut
), judged AS (
    SELECT *, CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN row_number() OVER (PARTITION BY flaw, email_key ORDER BY application_id) > 1 OR EXISTS (
            SELECT 1 FROM members WHERE lower(rtrim(email_address, ' ')) IS NOT DISTINCT FROM email_key
        ) THEN 'email_taken'
        ELSE 'accepted' END AS outcome
    FROM checked
)
SELECT application_id, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT coalesce(max(member_id), 0) FROM members)
            + row_number() OVER (PARTITION BY outcome ORDER BY application_id) END AS member_id,
       cut_name AS last_name, email AS email_address, salt
FROM judged
