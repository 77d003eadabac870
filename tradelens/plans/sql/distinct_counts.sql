-- Distinct orders, customers, items and selling days per period and product level, counted directly.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), g AS (
    SELECT o.*, COALESCE(p.group_name, 'FEED STUFF') AS grp FROM o LEFT JOIN products p USING (item_id) WHERE status <> 3
), p AS (
    SELECT 'all' AS period, NULL::DATE AS period_start, * FROM g
    UNION ALL SELECT 'year', date_trunc('year', order_date)::DATE, * FROM g
    UNION ALL SELECT 'quarter', date_trunc('quarter', order_date)::DATE, * FROM g
    UNION ALL SELECT 'month', date_trunc('month', order_date)::DATE, * FROM g
), l AS (
    SELECT 0 AS level, NULL::VARCHAR AS group_name, NULL::BIGINT AS item, * FROM p
    UNION ALL SELECT 1, grp, NULL, * FROM p
    UNION ALL SELECT 2, grp, item_id, * FROM p
)
SELECT period, period_start, level, group_name, item AS item_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT receiver_id) AS customers, count(DISTINCT item_id) AS items, count(DISTINCT order_date) AS selling_days
FROM l GROUP BY ALL
