-- Daily ordered tons against same-weekday, 21-day and 91-day trailing baselines.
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
), days AS (SELECT d::DATE AS day FROM range(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
s AS (
    SELECT days.day, CAST(COALESCE(sum(book.tons), 0) AS DECIMAL(18,4)) AS tons
    FROM days LEFT JOIN book ON book.order_date = days.day GROUP BY days.day
), w AS (
    SELECT day, tons,
           lag(tons, 7) OVER o AS l7, lag(tons, 14) OVER o AS l14, lag(tons, 21) OVER o AS l21,
           avg(tons::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS mean_21,
           sum(tons) OVER (ORDER BY day ROWS BETWEEN 90 PRECEDING AND CURRENT ROW) AS last_91,
           sum(tons) OVER (ORDER BY day ROWS BETWEEN 180 PRECEDING AND 91 PRECEDING) AS prior_90
    FROM s WINDOW o AS (ORDER BY day)
)
SELECT day, tons,
       CASE WHEN l7 IS NOT NULL THEN (COALESCE(l7, 0) + COALESCE(l14, 0) + COALESCE(l21, 0))::DOUBLE
            / ((l7 IS NOT NULL)::INT + (l14 IS NOT NULL)::INT + (l21 IS NOT NULL)::INT) END AS weekday_mean,
       mean_21, CAST(last_91 AS DECIMAL(18,4)) AS last_91, CAST(prior_90 AS DECIMAL(18,4)) AS prior_90,
       last_91::DOUBLE / NULLIF(prior_90, 0) AS ratio,
       last_91::DOUBLE / NULLIF(prior_90, 0) < 0.5 AS is_low, last_91::DOUBLE / NULLIF(prior_90, 0) > 2 AS is_high
FROM w
