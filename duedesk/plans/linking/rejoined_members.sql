SELECT a.member_id AS archive_id, m.member_id,
       coalesce(lower(rtrim(a.email_address, ' ')) = lower(rtrim(m.email_address, ' ')), false) AS same_email,
       lower(rtrim(a.first_name, ' ')) = lower(rtrim(m.first_name, ' '))
           AND lower(rtrim(a.last_name, ' ')) = lower(rtrim(m.last_name, ' '))
           AND a.date_of_birth = m.date_of_birth AS same_person,
       (m.membership_start_date - a.membership_end_date)::INTEGER AS days_away
FROM (
    SELECT a.member_id AS archive_key, m.member_id AS member_key
    FROM archived_members a JOIN members m USING (date_of_birth)
    UNION
    SELECT a.member_id, m.member_id
    FROM archived_members a JOIN members m ON lower(rtrim(a.email_address, ' ')) = lower(rtrim(m.email_address, ' '))
)
JOIN archived_members a ON a.member_id = archive_key
JOIN members m ON m.member_id = member_key
WHERE same_email OR same_person
