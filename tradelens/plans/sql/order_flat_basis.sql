-- Flat and basis tons of each current order version.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), n AS (
    SELECT *, round(tons / NULLIF(contract_tons, 0)) AS n,
           deal_type_id = 2 AND contract_tons > 0 AND status IN (1, 2) AS open_premium,
           greatest(tons - supplied_tons, 0) AS remaining
    FROM o
)
SELECT order_id, version_date, day_version,
       CAST(CASE WHEN open_premium AND n > 0 THEN closed_contracts * tons / n
                 WHEN open_premium THEN 0
                 WHEN status IN (4, 5) THEN remaining
                 ELSE tons END AS DECIMAL(18,4)) AS flat_tons,
       CAST(CASE WHEN open_premium AND n > 0 THEN (n - closed_contracts) * tons / n
                 WHEN open_premium THEN remaining
                 ELSE 0 END AS DECIMAL(18,4)) AS basis_tons
FROM n
