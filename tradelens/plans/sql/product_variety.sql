-- Distinct items per customer this year to date and over the same span last year.
SELECT receiver_id AS customer_id,
       count(DISTINCT CASE WHEN order_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' THEN item_id END) AS items_now,
       count(DISTINCT CASE WHEN order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN item_id END) AS items_prior,
       count(DISTINCT CASE WHEN order_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' THEN item_id END)
     - count(DISTINCT CASE WHEN order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN item_id END) AS change
FROM trade_orders WHERE status <> 3
GROUP BY receiver_id
HAVING items_now <> 0 OR items_prior <> 0
