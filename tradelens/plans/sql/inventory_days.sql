-- Stock ton-days over tons out in the 90 days to as_of, per item and location and per item.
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
), inv AS (
    SELECT snapshot_date, location_id, item_id, tons FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), i90 AS (SELECT * FROM inv WHERE snapshot_date BETWEEN DATE '2026-12-31' - 90 AND DATE '2026-12-31'),
o90 AS (SELECT * FROM legs WHERE delivery_date BETWEEN DATE '2026-12-31' - 90 AND DATE '2026-12-31' AND movement_type IN (2, 4)),
li AS (SELECT item_id, location_id, sum(tons) AS td FROM i90 GROUP BY ALL),
lo AS (SELECT item_id, location_id, sum(tons) AS tout FROM o90 GROUP BY ALL),
ai AS (SELECT item_id, sum(tons) AS td FROM i90 GROUP BY ALL),
ao AS (SELECT item_id, sum(tons) AS tout FROM o90 WHERE movement_type = 2 GROUP BY ALL),
rws AS (
    SELECT COALESCE(li.item_id, lo.item_id) AS item_id, COALESCE(li.location_id, lo.location_id) AS location_id, td, tout
    FROM li FULL JOIN lo ON li.item_id = lo.item_id AND li.location_id = lo.location_id
    UNION ALL
    SELECT COALESCE(ai.item_id, ao.item_id), NULL, td, tout FROM ai FULL JOIN ao ON ai.item_id = ao.item_id
)
SELECT item_id, location_id, CAST(td AS DECIMAL(18,4)) AS ton_days, CAST(tout AS DECIMAL(18,4)) AS tons_out, td::DOUBLE / NULLIF(tout, 0) AS days
FROM rws
