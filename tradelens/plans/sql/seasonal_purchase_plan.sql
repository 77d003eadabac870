-- Last year's tons of the coming quarter against stock and the open book, per item.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), inv AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), parts AS (
    SELECT item_id, tons AS q, 0 AS s, 0 AS os, 0 AS op FROM o
    WHERE status <> 3 AND order_date BETWEEN DATE '2025-12-31' AND DATE '2026-03-31'
    UNION ALL
    SELECT item_id, 0, tons, 0, 0 FROM inv
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM inv WHERE snapshot_date <= DATE '2026-12-31')
    UNION ALL
    SELECT item_id, 0, 0, CASE status WHEN 1 THEN tons ELSE greatest(tons - supplied_tons, 0) END, 0
    FROM o WHERE status IN (1, 2) AND supply_date IS NOT NULL
    UNION ALL
    SELECT item_id, 0, 0, 0, balance_tons FROM purchase_lines WHERE status BETWEEN 10 AND 29 AND supply_from IS NOT NULL
)
SELECT item_id, sum(q) AS quarter_tons, sum(s) AS stock_tons, sum(os) AS open_sales, sum(op) AS open_purchases,
       sum(s) - sum(os) + sum(op) AS net_tons, greatest(sum(q) - (sum(s) - sum(os) + sum(op)), 0) AS buy_tons
FROM parts GROUP BY item_id
