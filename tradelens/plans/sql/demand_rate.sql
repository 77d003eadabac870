-- Monthly and daily demand per item over the three full months before December 2026.
WITH lo AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
)
SELECT item_id, sum(tons)::DOUBLE / 3 AS monthly, sum(tons)::DOUBLE / 3 / 30 AS daily
FROM lo WHERE status <> 3 AND supply_date >= DATE '2026-09-01' AND supply_date < DATE '2026-12-01'
GROUP BY item_id
