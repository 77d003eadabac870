-- Deliveries and invoices of every sales order.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), s AS (
    SELECT order_id, max(receiver_id) AS customer_id, max(order_date) AS order_date, max(tons) AS ordered_tons FROM o GROUP BY order_id
), d AS (
    SELECT DISTINCT delivery_id, item_id, tons, delivery_date, unnest(order_ids) AS order_id
    FROM (SELECT DISTINCT ON (delivery_id) * FROM deliveries) WHERE status <> 9
), a AS (
    SELECT order_id, sum(tons) AS delivered_tons, count(*) AS deliveries, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
    FROM d GROUP BY order_id
), i AS (
    SELECT d.order_id, sum(l.tons) FILTER (WHERE l.item_id = d.item_id) AS invoiced_tons, count(DISTINCT invoice_id) AS invoices
    FROM invoice_lines l JOIN d USING (delivery_id) WHERE NOT is_draft GROUP BY d.order_id
)
SELECT order_id, customer_id, order_date, ordered_tons, COALESCE(delivered_tons, 0) AS delivered_tons, COALESCE(deliveries, 0) AS deliveries,
       first_delivery, last_delivery, COALESCE(invoiced_tons, 0) AS invoiced_tons, COALESCE(invoices, 0) AS invoices
FROM s LEFT JOIN a USING (order_id) LEFT JOIN i USING (order_id)
