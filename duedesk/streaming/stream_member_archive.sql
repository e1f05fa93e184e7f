SELECT archive_id, change_id, first_name, last_name, address_line1, address_line2, postcode, city, date_of_birth,
       email_address, telephone_number, membership_end_date
FROM {{deleted_members}}
