-- Every row with the first and last stage at which it exists, counted for each stage.
WITH removed AS {{cascade_delete}}, stages AS (
    SELECT stage::INTEGER AS stage FROM range(5) numbers (stage)
), all_items AS (
    SELECT stage, item_id, item_title FROM stages, catalogue WHERE stage = 0
    UNION ALL
    SELECT stage, item_id, item_title FROM stages, {{merge_catalogue_updates}} WHERE stage > 0
), new_loans AS (
    SELECT (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY checkout_id) AS loan_id, *
    FROM (SELECT DISTINCT * FROM checkouts)
    WHERE loan_date IS NOT NULL AND due_date IS NOT NULL
      AND member_id IN (SELECT member_id FROM members) AND item_id IN (SELECT item_id FROM all_items)
), every_loan AS (
    SELECT *, member_id IN (SELECT member_id FROM removed) AS cascades FROM (
        SELECT 0 AS since, loan_id, member_id, item_id, loan_date, due_date FROM loans
        UNION ALL
        SELECT 2, loan_id, member_id, item_id, loan_date, due_date FROM new_loans
    )
), all_loans AS (
    SELECT *, DATE '2023-04-05' - due_date AS days
    FROM stages, every_loan WHERE stage >= since AND NOT (stage = 4 AND cascades)
), all_fines AS (
    SELECT stage, loan_id, fine_owed - coalesce(amount_repaid, 0) AS outstanding
    FROM stages, (
        SELECT 0 AS since, loan_id, fine_owed, amount_repaid FROM fine_repayments
        UNION ALL
        SELECT 3, loan_id, fine_owed, amount_repaid FROM {{record_repayments}}
        WHERE outcome IN ('accepted', 'unknown_loan') AND loan_id IN (SELECT loan_id FROM every_loan)
    )
    WHERE stage >= since AND NOT (stage = 4 AND loan_id IN (SELECT loan_id FROM every_loan WHERE cascades))
), history AS (
    FROM all_fines JOIN all_loans USING (stage, loan_id) JOIN all_items USING (stage, item_id)
)
SELECT stage,
       (SELECT count(*) FROM members) - gone AS member_rows,
       (SELECT count(*) FROM all_items WHERE stage = s.stage) AS item_rows,
       (SELECT count(*) FROM all_loans WHERE stage = s.stage) AS loan_rows,
       (SELECT count(*) FROM all_fines WHERE stage = s.stage) AS fine_rows,
       (SELECT count(*) FROM archived_members) + gone AS archive_rows,
       (SELECT count(*) FROM history WHERE stage = s.stage) AS history_rows,
       (SELECT coalesce(sum(outstanding), 0) FROM history WHERE stage = s.stage)::DECIMAL(19, 4) AS history_outstanding,
       (SELECT coalesce(sum(length(item_title)), 0) FROM history WHERE stage = s.stage)::BIGINT AS history_title_length,
       (SELECT count(*) FROM all_items WHERE stage = s.stage AND lower(item_title) LIKE '%the %') AS search_matches,
       (SELECT count(*) FROM all_loans WHERE stage = s.stage AND loan_date = DATE '2023-03-27') AS loans_on_date,
       (SELECT coalesce(sum(days), 0) FROM all_loans WHERE stage = s.stage)::BIGINT AS total_overdue_days,
       (SELECT coalesce(sum(days), 0) * 0.10 FROM all_loans WHERE stage = s.stage AND days > 0)::DECIMAL(19, 4)
           AS total_fine_owed
FROM (SELECT stage, if(stage = 4, (SELECT count(DISTINCT member_id) FROM removed), 0) AS gone FROM stages) s
