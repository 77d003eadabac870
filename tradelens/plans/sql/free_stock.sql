-- Stock per location and item, less pending weighbridge messages and open sales orders.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), inv AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), parts AS (
    SELECT location_id, item_id, tons AS s, 0 AS m, 0 AS b FROM inv
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM inv WHERE snapshot_date <= DATE '2026-12-31')
    UNION ALL
    SELECT location_id, item_id, 0, COALESCE(truck_tons, 0) + COALESCE(trailer_tons, 0), 0
    FROM (SELECT DISTINCT * FROM weighbridge_messages) WHERE status = 0 AND message_date <= DATE '2026-12-31'
    UNION ALL
    SELECT * FROM (SELECT any_value(sender_id), any_value(item_id), 0, 0, max(greatest(tons - supplied_tons, 0))
                   FROM o WHERE status IN (1, 2) GROUP BY order_id)
)
SELECT location_id, item_id, sum(s) AS stock_tons, sum(m) AS message_tons, sum(b) AS order_tons, sum(s) - sum(m) - sum(b) AS free_tons
FROM parts GROUP BY ALL
