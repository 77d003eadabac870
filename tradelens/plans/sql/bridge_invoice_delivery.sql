-- Live invoice lines tracing through their delivery to a sales order, numbered per invoice.
WITH o AS (SELECT DISTINCT order_id FROM trade_orders),
links AS (SELECT DISTINCT x.delivery_id, x.order_id FROM (SELECT delivery_id, unnest(order_ids) AS order_id FROM deliveries) x JOIN o USING (order_id)),
t AS (SELECT i.invoice_id, i.line_id, i.line_no, i.delivery_id, l.order_id FROM invoice_lines i JOIN links l USING (delivery_id) WHERE NOT i.is_draft)
SELECT invoice_id, line_id, delivery_id, order_id, CAST(row_number() OVER (PARTITION BY invoice_id ORDER BY line_no, line_id, order_id) AS INTEGER) AS line_number
FROM t
