SELECT f.*, d.delivered_at, d.file_name
FROM order_feed f JOIN loaded d USING (delivery_id)
