-- Open orders covered by the first lots of their item with tons left: overlaps of running totals.
WITH v AS (
    SELECT DISTINCT * FROM trade_orders
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), o AS (
    SELECT order_id, m[1] AS tons, m[2] AS supply_date, m[3] AS item_id
    FROM (SELECT order_id, max(row(tons - supplied_tons, supply_date, item_id)) AS m FROM v WHERE status IN (1, 2) GROUP BY ALL)
    WHERE m[1] > 0
), due AS (
    SELECT *, sum(tons) OVER (PARTITION BY item_id ORDER BY supply_date NULLS LAST, order_id) AS upto FROM o
), s AS (
    SELECT * FROM stock_snapshots WHERE snapshot_date <= DATE '2026-12-31'
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), lot AS (
    SELECT item_id, 'stock' AS source, location_id, NULL AS purchase_id, NULL AS line_id, NULL AS supply_from, tons
    FROM s WHERE tons > 0 AND snapshot_date = (SELECT max(snapshot_date) FROM s)
    UNION ALL
    SELECT item_id, 'purchase', NULL, purchase_id, line_id, supply_from, balance_tons
    FROM purchase_lines WHERE status BETWEEN 10 AND 29 AND balance_tons > 0
), l AS (
    SELECT *, sum(tons) OVER (PARTITION BY item_id ORDER BY source = 'purchase', location_id, supply_from, purchase_id, line_id) AS upto FROM lot
), hit AS (
    SELECT order_id, source, location_id, purchase_id, line_id, due.item_id,
           least(due.upto, l.upto) - greatest(due.upto - due.tons, l.upto - l.tons) AS tons
    FROM due JOIN l ON l.item_id = due.item_id AND l.upto > due.upto - due.tons AND l.upto - l.tons < due.upto
)
SELECT * FROM hit
UNION ALL
SELECT order_id, 'none', NULL, NULL, NULL, item_id, tons - covered FROM (
    SELECT due.order_id, due.item_id, due.tons, COALESCE(sum(hit.tons), 0) AS covered FROM due LEFT JOIN hit USING (order_id) GROUP BY ALL
) WHERE tons > covered
