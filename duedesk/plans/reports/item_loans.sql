SELECT * FROM loans
WHERE item_id IN (SELECT item_id FROM desk_requests WHERE request_kind = 'item')
