-- Supply tons for months -3..-1 and a forecast for December 2026 and the two months after.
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
    SELECT receiver_id AS customer_id, item_id, year(supply_date) * 12 + month(supply_date) - 1 AS m, sum(tons) AS t
    FROM book WHERE supply_date IS NOT NULL GROUP BY ALL
), st AS (
    SELECT customer_id, item_id,
           sum(CASE WHEN m - (2026 * 12 + 11) BETWEEN -12 AND -1 AND t > 0 THEN t END)::DOUBLE
             / NULLIF(count(*) FILTER (WHERE m - (2026 * 12 + 11) BETWEEN -12 AND -1 AND t > 0), 0) AS mean,
           max(m) AS last_m
    FROM m GROUP BY ALL
), k AS (SELECT st.*, o AS "offset" FROM st, range(-3, 3) r(o)),
j AS (
    SELECT k.*, m.t::DOUBLE AS actual FROM k LEFT JOIN m ON m.customer_id = k.customer_id AND m.item_id = k.item_id AND m.m - (2026 * 12 + 11) = k."offset"
), fv AS (
    SELECT *, CASE WHEN "offset" < 0 THEN actual WHEN "offset" = 0 THEN CASE WHEN actual > 0 THEN actual ELSE mean END ELSE mean END AS tons,
           greatest(last_m + 1, 2026 * 12 + 11) AS sm
    FROM j
)
SELECT customer_id, item_id, CAST("offset" AS INTEGER) AS "offset", tons,
       COALESCE("offset" < 0 OR ("offset" = 0 AND actual > 0), false) AS is_actual,
       make_date((sm // 12)::BIGINT, (sm % 12 + 1)::BIGINT, 1) AS suggested_month
FROM fv WHERE tons IS NOT NULL
