-- Working days of each sales order to its agreed supply and last delivery, counted day by day.
WITH o AS (
    SELECT order_id, max(receiver_id) AS customer_id, max(order_date) AS order_date, max(supply_date) AS supply_date FROM (
        SELECT * FROM trade_orders
        QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
    ) WHERE status <> 3 GROUP BY ALL
), d AS (
    SELECT order_id, max(delivery_date) AS last_delivery
    FROM (SELECT unnest(order_ids) AS order_id, delivery_date FROM deliveries WHERE status <> 9) GROUP BY ALL
), j AS (SELECT * FROM o LEFT JOIN d USING (order_id)), days AS (
    SELECT d::DATE AS d, CASE dayofweek(d) WHEN 5 THEN 0.5 WHEN 6 THEN 0 ELSE 1 END AS w
    FROM range(DATE '2010-01-01', DATE '2035-01-01', INTERVAL 1 DAY) t(d)
), upto AS (SELECT d, sum(w) OVER (ORDER BY d) AS upto, sum(w) OVER (ORDER BY d) - w AS before FROM days)
SELECT order_id, customer_id, order_date, supply_date, last_delivery,
       CASE WHEN supply_date >= order_date THEN s.upto - o.before END AS planned_days,
       CASE WHEN last_delivery >= order_date THEN l.upto - o.before END AS actual_days,
       CASE WHEN last_delivery <= supply_date THEN 0 ELSE l.upto - s.upto END AS late_days
FROM j LEFT JOIN upto o ON o.d = order_date LEFT JOIN upto s ON s.d = supply_date LEFT JOIN upto l ON l.d = last_delivery
