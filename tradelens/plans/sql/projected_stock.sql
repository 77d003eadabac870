-- Projected stock per item for the 90 days after as_of.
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
), inv AS (
    SELECT snapshot_date, location_id, item_id, tons FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), stock AS (
    SELECT item_id, sum(tons) AS tons FROM inv
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM inv WHERE snapshot_date <= DATE '2026-12-31') GROUP BY item_id
), demand AS (
    SELECT item_id, sum(tons)::DOUBLE / 3 / 30 AS daily
    FROM o WHERE status <> 3 AND supply_date >= DATE '2026-09-01' AND supply_date < DATE '2026-12-01' GROUP BY item_id
), moves AS (
    SELECT item_id, greatest(supply_date, DATE '2027-01-01') AS day, -(CASE WHEN status = 1 THEN tons ELSE greatest(tons - supplied_tons, 0) END) AS delta
    FROM o WHERE status IN (1, 2) AND supply_date IS NOT NULL
    UNION ALL
    SELECT item_id, greatest(supply_from, DATE '2027-01-01'), balance_tons FROM purchase_lines
    WHERE status BETWEEN 10 AND 29 AND supply_from IS NOT NULL AND balance_tons IS NOT NULL
    UNION ALL
    SELECT item_id, DATE '2027-01-01', tons FROM stock
), daily_moves AS (SELECT item_id, day, sum(delta) AS delta FROM moves WHERE day <= DATE '2027-03-31' GROUP BY ALL),
items AS (SELECT item_id FROM daily_moves UNION SELECT item_id FROM demand),
grid AS (SELECT item_id, d::DATE AS day FROM items, range(DATE '2027-01-01', DATE '2027-04-01', INTERVAL 1 DAY) t(d))
SELECT g.item_id, g.day,
       sum(COALESCE(dm.delta, 0)) OVER (PARTITION BY g.item_id ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
         - COALESCE(dd.daily, 0.0) * (g.day - DATE '2026-12-31') AS projected
FROM grid g LEFT JOIN daily_moves dm ON dm.item_id = g.item_id AND dm.day = g.day LEFT JOIN demand dd ON dd.item_id = g.item_id
