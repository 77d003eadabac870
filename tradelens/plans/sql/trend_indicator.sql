-- Trend flag per customer from 2026 ordered tons to date against 2025 to the same day.
WITH r AS (
    SELECT rate_date,
           COALESCE(LAST_VALUE(CASE WHEN usd_rate > 0 THEN usd_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS u,
           COALESCE(LAST_VALUE(CASE WHEN eur_rate > 0 THEN eur_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS e
    FROM fx_rates WHERE rate_date IS NOT NULL
    WINDOW w AS (ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), n AS (
    SELECT *, round(tons / NULLIF(contract_tons, 0)) AS n,
           deal_type_id = 2 AND contract_tons > 0 AND status IN (1, 2) AS open_premium,
           greatest(tons - supplied_tons, 0) AS remaining
    FROM o WHERE status <> 3
), fb AS (
    SELECT *,
           CAST(CASE WHEN open_premium AND n > 0 THEN closed_contracts * tons / n WHEN open_premium THEN 0
                     WHEN status IN (4, 5) THEN remaining ELSE tons END AS DECIMAL(18,4)) AS flat_tons,
           CAST(CASE WHEN open_premium AND n > 0 THEN (n - closed_contracts) * tons / n WHEN open_premium THEN remaining
                     ELSE 0 END AS DECIMAL(18,4)) AS basis_tons
    FROM n
), v AS (
    SELECT fb.*, r.u, r.e,
           CASE WHEN deal_type_id = 2 AND premium > 0 THEN flat_tons * closed_price + basis_tons * provisional_price
                ELSE price * tons END AS value
    FROM fb LEFT JOIN r ON r.rate_date = fb.order_date
), book AS (
    SELECT order_id, version_date, day_version, receiver_id, item_id, order_date, supply_date, status, action_code,
           tons, supplied_tons, CAST(remaining AS DECIMAL(18,4)) AS remaining_tons, flat_tons, basis_tons,
           CAST(CASE WHEN currency = '$' THEN price WHEN currency = 'Eur' THEN price * e / NULLIF(u, 0)
                     ELSE price / NULLIF(u, 0) END AS DECIMAL(18,4)) AS price_usd,
           CAST(CASE WHEN currency = '$' THEN value WHEN currency = 'Eur' THEN value * e / NULLIF(u, 0)
                     ELSE value / NULLIF(u, 0) END AS DECIMAL(18,4)) AS value_usd,
           CASE WHEN supply_date IS NULL THEN NULL WHEN supply_date - order_date > 60 THEN 1 ELSE 2 END AS is_spot,
           CASE WHEN supply_date IS NULL THEN NULL ELSE status IN (1, 2) AND DATE '2026-12-31' - supply_date > 80 END AS is_old
    FROM v
), g AS (
    SELECT receiver_id AS customer_id,
           CAST(sum(CASE WHEN year(order_date) = 2026 AND order_date <= DATE '2026-12-31' THEN tons ELSE 0 END) AS DECIMAL(18,4)) AS y0,
           CAST(sum(CASE WHEN year(order_date) = 2025 AND order_date <= DATE '2025-12-31' THEN tons ELSE 0 END) AS DECIMAL(18,4)) AS y1,
           CAST(sum(CASE WHEN year(order_date) = 2024 AND order_date <= DATE '2024-12-31' THEN tons ELSE 0 END) AS DECIMAL(18,4)) AS y2,
           CAST(sum(CASE WHEN year(order_date) = 2023 AND order_date <= DATE '2023-12-31' THEN tons ELSE 0 END) AS DECIMAL(18,4)) AS y3
    FROM book WHERE year(order_date) BETWEEN 2023 AND 2026 GROUP BY receiver_id
), c AS (SELECT * FROM g WHERE y0 <> 0 OR y1 <> 0 OR y2 <> 0 OR y3 <> 0)
SELECT customer_id, y0 AS current_tons, y1 AS prior_tons, (y0 - y1)::DOUBLE / NULLIF(y1, 0) AS pct,
       CAST(CASE WHEN y0 - y1 > 2000 THEN 1 WHEN (y0 - y1)::DOUBLE / NULLIF(y1, 0) >= 0.5 THEN 1
                 WHEN y0 - y1 < -2000 THEN -1 WHEN (y0 - y1)::DOUBLE / NULLIF(y1, 0) < -0.4 THEN -1
                 WHEN y0 - y1 < -200 THEN 0 WHEN (y0 - y1)::DOUBLE / NULLIF(y1, 0) < -0.2 THEN 0 END AS INTEGER) AS trend
FROM c
