-- Top category over 3 and 12 months, its 12-month share and last sale, and the favourite weekday.
WITH o AS (
    SELECT DISTINCT * FROM trade_orders WHERE status <> 3
), r AS (
    SELECT o.*, p.category,
           o.order_date > DATE '2025-12-31' AND o.order_date <= DATE '2026-12-31' AS in12,
           o.order_date > DATE '2026-09-30' AND o.order_date <= DATE '2026-12-31' AS in3
    FROM o LEFT JOIN products p ON p.item_id = o.item_id
), all12 AS (SELECT receiver_id, sum(tons) AS t FROM r WHERE in12 GROUP BY receiver_id),
c12 AS (
    SELECT receiver_id, category, sum(tons) AS t, max(order_date) AS last_sale FROM r WHERE in12 AND category IS NOT NULL GROUP BY receiver_id, category
    QUALIFY row_number() OVER (PARTITION BY receiver_id ORDER BY sum(tons) DESC, category DESC) = 1
), c3 AS (
    SELECT receiver_id, category FROM r WHERE in3 AND category IS NOT NULL GROUP BY receiver_id, category
    QUALIFY row_number() OVER (PARTITION BY receiver_id ORDER BY sum(tons) DESC, category DESC) = 1
), wd AS (
    SELECT receiver_id, dayofweek(order_date) + 1 AS weekday FROM r WHERE in12 GROUP BY receiver_id, dayofweek(order_date) + 1
    QUALIFY row_number() OVER (PARTITION BY receiver_id ORDER BY count(DISTINCT order_id) DESC, dayofweek(order_date) + 1 DESC) = 1
)
SELECT all12.receiver_id AS customer_id, c3.category AS top_category_3m, c12.category AS top_category_12m,
       c12.t::DOUBLE / NULLIF(all12.t, 0) AS share_12m, c12.last_sale AS last_sale_12m, CAST(wd.weekday AS INTEGER) AS weekday
FROM all12 LEFT JOIN c12 USING (receiver_id) LEFT JOIN c3 USING (receiver_id) LEFT JOIN wd USING (receiver_id)
