SELECT *, false AS is_new FROM archived_members
UNION ALL
SELECT archive_id, first_name, last_name, address_line1, address_line2, postcode, city, date_of_birth,
       email_address, telephone_number, membership_end_date, true
FROM {{deleted_members}}
