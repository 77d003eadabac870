-- Orders and tons around each holiday in 2026 and 2025.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), firsts AS (
    SELECT holiday_id, min(holiday_date) FILTER (WHERE year(holiday_date) = 2026) AS f,
           min(holiday_date) FILTER (WHERE year(holiday_date) = 2025) AS g
    FROM holidays WHERE day_no = 1 GROUP BY holiday_id HAVING f IS NOT NULL OR g IS NOT NULL
), grid AS (
    SELECT holiday_id, k AS day_offset, f + k::INT AS day, g + k::INT AS other_day FROM firsts, range(-30, 31) r(k)
), daily AS (
    SELECT order_date, sum(tons) AS tons, count(DISTINCT order_id) AS orders
    FROM o WHERE status <> 3 AND order_date <= DATE '2026-12-31' GROUP BY order_date
), j AS (
    SELECT grid.*, a.tons AS t, a.orders AS n, b.tons AS ot, b.orders AS m,
           max(day_offset) FILTER (WHERE a.orders > 0) OVER (PARTITION BY holiday_id) AS last
    FROM grid LEFT JOIN daily a ON a.order_date = day LEFT JOIN daily b ON b.order_date = other_day
)
SELECT holiday_id, day_offset, day, other_day,
       CASE WHEN EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_id = j.holiday_id AND h.holiday_date = COALESCE(day, other_day))
            THEN 'holiday' WHEN day_offset < 0 THEN 'before' ELSE 'after' END AS part,
       CASE WHEN day IS NOT NULL THEN COALESCE(t, 0) END AS tons, CASE WHEN day IS NOT NULL THEN COALESCE(n, 0) END AS orders,
       CASE WHEN other_day IS NOT NULL AND day_offset <= last THEN COALESCE(ot, 0) END AS other_tons,
       CASE WHEN other_day IS NOT NULL AND day_offset <= last THEN COALESCE(m, 0) END AS other_orders
FROM j
