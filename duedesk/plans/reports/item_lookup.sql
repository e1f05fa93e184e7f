SELECT DISTINCT request_id, catalogue.*
FROM desk_requests JOIN catalogue USING (item_id)
WHERE request_kind = 'item'
