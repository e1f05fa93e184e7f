SELECT member_id, salt IS NULL AS salt_missing,
       count(*) OVER (PARTITION BY password_hash) AS accounts_with_hash,
       min(member_id) OVER (PARTITION BY password_hash) AS first_member_id
FROM members
QUALIFY salt_missing OR accounts_with_hash > 1
