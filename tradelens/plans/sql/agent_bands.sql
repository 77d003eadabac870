-- Agents counted by year-to-date attainment band of their customers' targets.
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
), t AS (SELECT DISTINCT * FROM targets WHERE is_active AND target_year = 2026),
days AS (
    SELECT d::DATE AS day, CASE dayofweek(d) WHEN 6 THEN 0.0 WHEN 5 THEN 0.5 ELSE 1.0 END AS weight
    FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) x(d)
), w AS (SELECT sum(weight) AS w FROM days),
dt AS (
    SELECT t.customer_id, t.item_id, days.day,
           CASE WHEN dayofweek(days.day) = 5 THEN 0.0 ELSE COALESCE(t.target_tons, t.potential_tons * t.percent / 100)::DOUBLE * days.weight / w.w END AS day_target
    FROM t, days, w
), tg AS (
    SELECT customer_id, item_id, sum(day_target) AS ytd_target,
           sum(CASE WHEN day >= DATE '2026-12-01' THEN day_target ELSE 0 END) AS mtd_target
    FROM dt GROUP BY ALL
), a AS (
    SELECT receiver_id AS customer_id, item_id,
           sum(CASE WHEN order_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' THEN tons ELSE 0 END) AS ytd_actual,
           sum(CASE WHEN order_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' THEN tons ELSE 0 END) AS mtd_actual,
           sum(CASE WHEN order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN tons ELSE 0 END) AS ly
    FROM book GROUP BY ALL
), att AS (
    SELECT tg.customer_id, tg.ytd_target, COALESCE(a.ytd_actual, 0) AS ytd_actual FROM tg LEFT JOIN a USING (customer_id, item_id)
), per AS (
    SELECT p.agent_id, sum(att.ytd_actual)::DOUBLE / NULLIF(sum(att.ytd_target), 0) AS pct
    FROM att JOIN parties p ON p.party_id = att.customer_id WHERE p.agent_id IS NOT NULL GROUP BY p.agent_id
), banded AS (
    SELECT CASE WHEN pct < 0.7 THEN 'under_70' WHEN pct < 1.0 THEN '70_to_100' ELSE 'on_target' END AS band FROM per WHERE pct IS NOT NULL
)
SELECT b.band, count(banded.band) AS agents
FROM (VALUES ('under_70'), ('70_to_100'), ('on_target')) b(band) LEFT JOIN banded ON banded.band = b.band
GROUP BY b.band
