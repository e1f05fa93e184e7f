SELECT member_id, updated.last_name, updated.telephone_number, email_address, last_change_id
FROM {{update_member_details}} AS updated JOIN members USING (member_id)
ANTI JOIN (SELECT member_id FROM member_changes WHERE change_kind = 'delete') USING (member_id)
