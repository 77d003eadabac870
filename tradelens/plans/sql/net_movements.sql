-- Daily net movement per item at supply locations other than the own warehouses and company.
WITH r AS (
    SELECT rate_date,
           COALESCE(LAST_VALUE(CASE WHEN usd_rate > 0 THEN usd_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS u,
           COALESCE(LAST_VALUE(CASE WHEN eur_rate > 0 THEN eur_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS e
    FROM fx_rates WHERE rate_date IS NOT NULL
    WINDOW w AS (ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
    SELECT d.*,
           CASE WHEN d.currency = '$' THEN d.tons * d.price
                WHEN d.currency = 'Eur' THEN d.tons * d.price * r.e / NULLIF(r.u, 0)
                ELSE d.tons * d.price / NULLIF(r.u, 0) END AS usd
    FROM (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1) d
    LEFT JOIN r ON r.rate_date = d.delivery_date
    WHERE d.status <> 9
), legs AS (
    SELECT delivery_id, 1 AS movement_type, receiver_id AS location_id, item_id, delivery_date, tons, usd FROM d WHERE action_code = 2
    UNION ALL SELECT delivery_id, 2, sender_id, item_id, delivery_date, tons, usd FROM d WHERE action_code IN (1, 11, 12)
    UNION ALL SELECT delivery_id, 3, receiver_id, item_id, delivery_date, tons, usd FROM d WHERE action_code IN (6, 7)
    UNION ALL SELECT delivery_id, 4, sender_id, item_id, delivery_date, tons, usd FROM d WHERE action_code IN (6, 7)
), third AS (
    SELECT party_id FROM parties WHERE lower(trim(activity)) = 'supply location' AND party_id NOT IN (1144, 1411, 1367, 1366, 1289, 1101, 943, 1)
)
SELECT location_id, item_id, delivery_date AS day,
       CAST(sum(CASE WHEN movement_type IN (1, 3) THEN tons ELSE 0 END) AS DECIMAL(18,4)) AS tons_in,
       CAST(sum(CASE WHEN movement_type IN (2, 4) THEN tons ELSE 0 END) AS DECIMAL(18,4)) AS tons_out,
       CAST(sum(CASE WHEN movement_type IN (1, 3) THEN tons ELSE 0 END) - sum(CASE WHEN movement_type IN (2, 4) THEN tons ELSE 0 END) AS DECIMAL(18,4)) AS net_tons
FROM legs WHERE location_id IN (SELECT party_id FROM third)
GROUP BY location_id, item_id, delivery_date
