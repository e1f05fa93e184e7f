WITH calendar AS (
    SELECT unnest(generate_series(min(loan_date), DATE '2023-04-05', INTERVAL 1 DAY))::DATE AS on_date FROM loans
), still_out AS (
    SELECT on_date, count(*) AS loans_out, count(*) FILTER (due_date < on_date) AS loans_overdue
    FROM calendar JOIN loans ON loan_date <= on_date AND coalesce(return_date, DATE '9999-12-31') > on_date
    GROUP BY ALL
)
SELECT on_date,
       (SELECT count(*) FROM loans WHERE loan_date = on_date) AS lent,
       (SELECT count(*) FROM loans WHERE return_date = on_date) AS returned,
       coalesce(loans_out, 0) AS loans_out, coalesce(loans_overdue, 0) AS loans_overdue
FROM calendar LEFT JOIN still_out USING (on_date)
