-- Last order date, days since as_of, and selling days over the 365 days to as_of.
SELECT receiver_id AS customer_id, max(order_date) AS last_order,
       CAST(DATE '2026-12-31' - max(order_date) AS INTEGER) AS days_since,
       count(DISTINCT CASE WHEN order_date > DATE '2026-12-31' - 365 THEN order_date END) AS selling_days,
       365.0 / NULLIF(count(DISTINCT CASE WHEN order_date > DATE '2026-12-31' - 365 THEN order_date END), 0) AS days_per_selling_day
FROM (SELECT DISTINCT * FROM trade_orders) WHERE order_date <= DATE '2026-12-31'
GROUP BY receiver_id
