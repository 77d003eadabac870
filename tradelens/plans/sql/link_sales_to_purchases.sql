-- Sale delivery -> purchase delivery it was taken from -> purchase order (id text starting 2000).
WITH s AS (
    SELECT delivery_id, unnest(source_delivery_ids) AS source_id
    FROM deliveries WHERE action_code IN (1, 11, 12, 14)
), p AS (
    SELECT delivery_id AS source_id, unnest(order_ids) AS purchase_id FROM deliveries
)
SELECT DISTINCT s.delivery_id, p.purchase_id
FROM s JOIN p ON s.source_id = p.source_id
WHERE CAST(p.purchase_id AS VARCHAR) LIKE '2000%'
