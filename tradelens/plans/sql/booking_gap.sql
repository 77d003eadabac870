-- Normal monthly supply volume (best 3 of the 13 calendar months from a year before as_of on, scaled by active months) against January 2027 bookings.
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
), m AS (
    SELECT receiver_id AS customer_id, year(supply_date) * 12 + month(supply_date) AS m, sum(tons) AS t
    FROM book WHERE supply_date >= DATE '2025-12-31' GROUP BY ALL
), span AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t DESC) AS rn FROM m WHERE m <= 2026 * 12 + 12
), norm AS (
    SELECT customer_id, sum(CASE WHEN rn <= 3 THEN t END)::DOUBLE / 3 * count(*) FILTER (WHERE t > 0) / 13 AS norm FROM span GROUP BY customer_id
), booked AS (SELECT customer_id, t AS booked FROM m WHERE m = 2027 * 12 + 1)
SELECT COALESCE(n.customer_id, b.customer_id) AS customer_id, COALESCE(n.norm, 0.0) AS norm, CAST(COALESCE(b.booked, 0) AS DECIMAL(18,4)) AS booked,
       COALESCE(n.norm, 0.0) - COALESCE(b.booked, 0)::DOUBLE AS gap
FROM norm n FULL JOIN booked b USING (customer_id)
