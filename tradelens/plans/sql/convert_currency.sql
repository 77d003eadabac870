-- Delivery value in USD and NIS at the filled rates of the delivery date.
WITH r AS (
    SELECT rate_date,
           COALESCE(LAST_VALUE(CASE WHEN usd_rate > 0 THEN usd_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS u,
           COALESCE(LAST_VALUE(CASE WHEN eur_rate > 0 THEN eur_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS e
    FROM fx_rates WHERE rate_date IS NOT NULL
    WINDOW w AS (ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1
)
SELECT d.delivery_id, d.delivery_date, d.currency,
       CAST(d.price * d.tons AS DECIMAL(18,4)) AS value,
       CAST(CASE WHEN d.currency = '$' THEN d.price * d.tons
                 WHEN d.currency = 'Eur' THEN d.price * d.tons * r.e / NULLIF(r.u, 0)
                 ELSE d.price * d.tons / NULLIF(r.u, 0) END AS DECIMAL(18,4)) AS value_usd,
       CAST(CASE WHEN d.currency = '$' THEN d.price * d.tons * r.u
                 WHEN d.currency = 'Eur' THEN d.price * d.tons * r.e
                 ELSE d.price * d.tons END AS DECIMAL(18,4)) AS value_nis
FROM d LEFT JOIN r ON r.rate_date = d.delivery_date
