-- Order-delivery pairs; undelivered orders get delivery id -order_id.
WITH o AS (SELECT DISTINCT order_id FROM trade_orders),
pairs AS (
    SELECT DISTINCT x.order_id, x.delivery_id
    FROM (SELECT delivery_id, unnest(order_ids) AS order_id FROM deliveries) x JOIN o USING (order_id)
)
SELECT order_id, delivery_id FROM pairs
UNION ALL
SELECT order_id, -order_id FROM o WHERE order_id NOT IN (SELECT order_id FROM pairs)
