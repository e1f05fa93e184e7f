SELECT member_id,
       (SELECT coalesce(max(member_id), 0) FROM archived_members)
           + row_number() OVER (ORDER BY member_id) AS archive_id,
       loans_lost, fines_lost
FROM {{purge_impact_report}}
WHERE open_loans_lost = 0 AND debt_lost = 0 AND NOT blocks_delete
