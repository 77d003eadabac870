-- Rows with each link between the raw tables, and those whose link leads nowhere.
SELECT 'trade_orders' AS table_name, 'receiver_id' AS column_name, count(receiver_id) AS checked,
       count(receiver_id) FILTER (WHERE receiver_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM trade_orders)
UNION ALL
SELECT 'trade_orders' AS table_name, 'sender_id' AS column_name, count(sender_id) AS checked,
       count(sender_id) FILTER (WHERE sender_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM trade_orders)
UNION ALL
SELECT 'trade_orders' AS table_name, 'item_id' AS column_name, count(NULLIF(item_id, 0)) AS checked,
       count(NULLIF(item_id, 0)) FILTER (WHERE item_id NOT IN (SELECT item_id FROM products)) AS orphans FROM (SELECT DISTINCT * FROM trade_orders)
UNION ALL
SELECT 'deliveries' AS table_name, 'receiver_id' AS column_name, count(receiver_id) AS checked,
       count(receiver_id) FILTER (WHERE receiver_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM deliveries)
UNION ALL
SELECT 'deliveries' AS table_name, 'sender_id' AS column_name, count(sender_id) AS checked,
       count(sender_id) FILTER (WHERE sender_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM deliveries)
UNION ALL
SELECT 'deliveries' AS table_name, 'item_id' AS column_name, count(NULLIF(item_id, 0)) AS checked,
       count(NULLIF(item_id, 0)) FILTER (WHERE item_id NOT IN (SELECT item_id FROM products)) AS orphans FROM (SELECT DISTINCT * FROM deliveries)
UNION ALL
SELECT 'invoice_lines' AS table_name, 'customer_id' AS column_name, count(customer_id) AS checked,
       count(customer_id) FILTER (WHERE customer_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM invoice_lines)
UNION ALL
SELECT 'invoice_lines' AS table_name, 'item_id' AS column_name, count(NULLIF(item_id, 0)) AS checked,
       count(NULLIF(item_id, 0)) FILTER (WHERE item_id NOT IN (SELECT item_id FROM products)) AS orphans FROM (SELECT DISTINCT * FROM invoice_lines)
UNION ALL
SELECT 'invoice_lines' AS table_name, 'delivery_id' AS column_name, count(delivery_id) AS checked,
       count(delivery_id) FILTER (WHERE delivery_id NOT IN (SELECT delivery_id FROM deliveries)) AS orphans FROM (SELECT DISTINCT * FROM invoice_lines)
UNION ALL
SELECT 'payments' AS table_name, 'customer_id' AS column_name, count(customer_id) AS checked,
       count(customer_id) FILTER (WHERE customer_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments' AS table_name, 'invoice_id' AS column_name, count(invoice_id) AS checked,
       count(invoice_id) FILTER (WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_lines)) AS orphans FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'purchase_lines' AS table_name, 'supplier_id' AS column_name, count(supplier_id) AS checked,
       count(supplier_id) FILTER (WHERE supplier_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM purchase_lines)
UNION ALL
SELECT 'purchase_lines' AS table_name, 'warehouse_id' AS column_name, count(warehouse_id) AS checked,
       count(warehouse_id) FILTER (WHERE warehouse_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM purchase_lines)
UNION ALL
SELECT 'purchase_lines' AS table_name, 'item_id' AS column_name, count(NULLIF(item_id, 0)) AS checked,
       count(NULLIF(item_id, 0)) FILTER (WHERE item_id NOT IN (SELECT item_id FROM products)) AS orphans FROM (SELECT DISTINCT * FROM purchase_lines)
UNION ALL
SELECT 'expense_lines' AS table_name, 'item_id' AS column_name, count(NULLIF(item_id, 0)) AS checked,
       count(NULLIF(item_id, 0)) FILTER (WHERE item_id NOT IN (SELECT item_id FROM products)) AS orphans FROM (SELECT DISTINCT * FROM expense_lines)
UNION ALL
SELECT 'expense_lines' AS table_name, 'purchase_id' AS column_name, count(purchase_id) AS checked,
       count(purchase_id) FILTER (WHERE purchase_id NOT IN (SELECT purchase_id FROM purchase_lines)) AS orphans FROM (SELECT DISTINCT * FROM expense_lines)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'location_id' AS column_name, count(location_id) AS checked,
       count(location_id) FILTER (WHERE location_id NOT IN (SELECT party_id FROM parties)) AS orphans FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'item_id' AS column_name, count(NULLIF(item_id, 0)) AS checked,
       count(NULLIF(item_id, 0)) FILTER (WHERE item_id NOT IN (SELECT item_id FROM products)) AS orphans FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'deliveries', 'source_delivery_ids', count(*) FILTER (WHERE len(source_delivery_ids) > 0),
       count(*) FILTER (WHERE NOT list_has_all((SELECT list(x) FROM (SELECT delivery_id FROM deliveries) t(x)), source_delivery_ids)) FROM (SELECT DISTINCT * FROM deliveries)
UNION ALL
SELECT 'deliveries', 'order_ids', count(*) FILTER (WHERE len(order_ids) > 0),
       count(*) FILTER (WHERE NOT list_has_all((SELECT list(x) FROM (SELECT order_id FROM trade_orders UNION SELECT purchase_id FROM purchase_lines) t(x)), order_ids)) FROM (SELECT DISTINCT * FROM deliveries)
