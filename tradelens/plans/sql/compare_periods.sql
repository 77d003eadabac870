-- Orders per item in each standing period on 2026-12-31, a Thursday, beside the period before.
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
), spans (period, first, last, p_first, p_last) AS (VALUES
    ('today', DATE '2026-12-31', DATE '2026-12-31', DATE '2026-12-24', DATE '2026-12-24'),
    ('yesterday', DATE '2026-12-30', DATE '2026-12-30', DATE '2026-12-23', DATE '2026-12-23'),
    ('week', DATE '2026-12-27', DATE '2026-12-31', DATE '2026-12-20', DATE '2026-12-24'),
    ('last_week', DATE '2026-12-20', DATE '2026-12-26', DATE '2026-12-13', DATE '2026-12-19'),
    ('month', DATE '2026-12-01', DATE '2026-12-31', DATE '2026-11-01', DATE '2026-11-30'),
    ('last_month', DATE '2026-11-01', DATE '2026-11-30', DATE '2026-10-01', DATE '2026-10-31'),
    ('year', DATE '2026-01-01', DATE '2026-12-31', DATE '2025-01-01', DATE '2025-12-31')
), marked AS (
    SELECT period, book.*, order_date BETWEEN first AND last AS now, order_date BETWEEN p_first AND p_last AS before
    FROM spans JOIN book ON order_date BETWEEN first AND last OR order_date BETWEEN p_first AND p_last
)
SELECT period, item_id,
       count(DISTINCT order_id) FILTER (now) AS orders, COALESCE(sum(tons) FILTER (now), 0) AS tons,
       COALESCE(sum(value_usd) FILTER (now), 0) AS value_usd, count(DISTINCT order_id) FILTER (before) AS prior_orders,
       COALESCE(sum(tons) FILTER (before), 0) AS prior_tons, COALESCE(sum(value_usd) FILTER (before), 0) AS prior_value_usd
FROM marked GROUP BY ALL
