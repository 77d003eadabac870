-- Active ships ranked by their latest loading date, never loaded last, with their import purchases.
WITH g AS (
    SELECT lower(trim(ship_name)) AS ship, count(DISTINCT purchase_id) AS purchase_orders, sum(ordered_tons) AS ordered_tons,
           min(order_date) AS first_order_date, max(eta) AS latest_eta
    FROM purchase_lines GROUP BY lower(trim(ship_name))
), s AS (SELECT ship_id, trim(name) AS ship_name, list_max(loading_dates) AS latest_loading_date FROM ships WHERE is_active)
SELECT ship_id, ship_name, latest_loading_date, coalesce(purchase_orders, 0) AS purchase_orders,
       CAST(coalesce(ordered_tons, 0) AS DECIMAL(18,4)) AS ordered_tons, first_order_date, latest_eta,
       CAST(row_number() OVER (ORDER BY latest_loading_date DESC NULLS LAST, ship_name, ship_id) AS INTEGER) AS recency_rank
FROM s LEFT JOIN g ON lower(s.ship_name) = g.ship
