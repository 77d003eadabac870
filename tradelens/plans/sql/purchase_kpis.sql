-- Purchase KPIs per supplier and order month over the purchase order fact.
WITH r AS (
    SELECT rate_date,
           COALESCE(LAST_VALUE(CASE WHEN usd_rate > 0 THEN usd_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS u,
           COALESCE(LAST_VALUE(CASE WHEN eur_rate > 0 THEN eur_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS e
    FROM fx_rates WHERE rate_date IS NOT NULL
    WINDOW w AS (ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), fb AS (
    SELECT p.*,
           CAST(CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15) THEN p.closed_contracts * pr.contract_tons ELSE p.balance_tons END AS DECIMAL(18,4)) AS flat_tons,
           CAST(CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15) THEN p.open_contracts * pr.contract_tons ELSE 0 END AS DECIMAL(18,4)) AS basis_tons
    FROM purchase_lines p LEFT JOIN products pr ON pr.item_id = p.item_id
), v AS (
    SELECT fb.*, CASE WHEN premium IS NOT NULL AND premium <> 0 THEN flat_tons::DOUBLE * closed_price + basis_tons::DOUBLE * provisional_price
                      ELSE total_amount::DOUBLE * flat_tons / NULLIF(original_tons, 0) END AS value, r.u, r.e
    FROM fb LEFT JOIN r ON r.rate_date = fb.order_date
), usd AS (
    SELECT v.*, CASE WHEN currency = '$' THEN value WHEN currency = 'Eur' THEN value * e / NULLIF(u, 0) ELSE value / NULLIF(u, 0) END AS value_usd
    FROM v WHERE original_tons <> 0
)
, fpo AS (
SELECT purchase_id, line_id, supplier_id, item_id, order_date, status, supply_from,
       CAST(CASE WHEN received_tons > 0 THEN received_tons WHEN original_tons IS NOT NULL AND original_tons <> 0 THEN original_tons ELSE ordered_tons END AS DECIMAL(18,4)) AS tons,
       balance_tons, status BETWEEN 10 AND 29 AS is_open, supply_from > DATE '2026-12-31' AS is_future,
       CASE WHEN supply_until IS NOT NULL THEN status BETWEEN 10 AND 29 AND supply_until < DATE '2026-12-31' END AS is_late,
       flat_tons, basis_tons, CAST(value_usd AS DECIMAL(18,4)) AS value_usd,
       CAST(CASE WHEN u > 0 THEN CAST(value_usd AS DECIMAL(18,4)) * u END AS DECIMAL(18,4)) AS value_nis, ship_name, eta
FROM usd
)
SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, CAST(sum(tons) AS DECIMAL(18,4)) AS tons,
       CAST(sum(balance_tons) AS DECIMAL(18,4)) AS balance_tons, CAST(sum(value_usd) AS DECIMAL(18,4)) AS value_usd,
       sum(value_usd)::DOUBLE / NULLIF(sum(tons), 0) AS mean_cost, count(DISTINCT purchase_id) AS orders,
       avg(greatest(COALESCE(supply_from - order_date, 0), 0)::DOUBLE) AS lead_days
FROM fpo GROUP BY ALL
