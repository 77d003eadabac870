-- The plan split into a basis book opening at zero and the flat remainder.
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
    SELECT snapshot_date, location_id, item_id, tons, avg_price FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), stock AS (
    SELECT item_id, sum(tons) AS tons FROM inv
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM inv WHERE snapshot_date <= DATE '2026-12-31') GROUP BY item_id
), pfb AS (
    SELECT p.*,
           CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15) THEN p.open_contracts * pr.contract_tons ELSE 0 END AS basis_tons_p
    FROM purchase_lines p LEFT JOIN products pr ON pr.item_id = p.item_id
), tm AS (
    SELECT item_id, mon, sum(s) AS sales, sum(p) AS purchases FROM (
        SELECT item_id, greatest(date_trunc('month', supply_date)::DATE, DATE '2026-12-01') AS mon, CASE WHEN status = 1 THEN tons WHEN status = 2 THEN greatest(tons - supplied_tons, 0) END AS s, 0 AS p
        FROM book WHERE supply_date IS NOT NULL AND (CASE WHEN status = 1 THEN tons WHEN status = 2 THEN greatest(tons - supplied_tons, 0) END) IS NOT NULL
        UNION ALL
        SELECT item_id, greatest(date_trunc('month', supply_from)::DATE, DATE '2026-12-01'), 0, CASE WHEN status BETWEEN 10 AND 29 THEN balance_tons END
        FROM pfb WHERE supply_from IS NOT NULL AND (CASE WHEN status BETWEEN 10 AND 29 THEN balance_tons END) IS NOT NULL
    ) GROUP BY item_id, mon
), bm AS (
    SELECT item_id, mon, sum(s) AS sales, sum(p) AS purchases FROM (
        SELECT item_id, greatest(date_trunc('month', supply_date)::DATE, DATE '2026-12-01') AS mon, CASE WHEN status = 1 THEN basis_tons END AS s, 0 AS p
        FROM book WHERE supply_date IS NOT NULL AND (CASE WHEN status = 1 THEN basis_tons END) IS NOT NULL
        UNION ALL
        SELECT item_id, greatest(date_trunc('month', supply_from)::DATE, DATE '2026-12-01'), 0, CASE WHEN status IN (10, 15) THEN basis_tons_p END
        FROM pfb WHERE supply_from IS NOT NULL AND (CASE WHEN status IN (10, 15) THEN basis_tons_p END) IS NOT NULL
    ) GROUP BY item_id, mon
), items AS (
    SELECT COALESCE(l.item_id, s.item_id) AS item_id, greatest(COALESCE(l.last_m, DATE '2026-12-01'), DATE '2026-12-01') AS last_m
    FROM (SELECT item_id, max(mon) AS last_m FROM tm GROUP BY item_id) l FULL JOIN stock s ON s.item_id = l.item_id
), grid AS (
    SELECT item_id, d::DATE AS mon FROM items, range(DATE '2026-12-01', last_m + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)
), plan AS (
    SELECT g.item_id, g.mon AS month, COALESCE(tm.purchases, 0) AS purchases, COALESCE(tm.sales, 0) AS sales,
           COALESCE(s.tons, 0) + sum(COALESCE(tm.purchases, 0)) OVER w - sum(COALESCE(tm.sales, 0)) OVER w AS closing,
           COALESCE(bm.purchases, 0) AS b_purchases, COALESCE(bm.sales, 0) AS b_sales,
           sum(COALESCE(bm.purchases, 0)) OVER w - sum(COALESCE(bm.sales, 0)) OVER w AS b_closing
    FROM grid g LEFT JOIN tm ON tm.item_id = g.item_id AND tm.mon = g.mon LEFT JOIN bm ON bm.item_id = g.item_id AND bm.mon = g.mon
    LEFT JOIN stock s ON s.item_id = g.item_id
    WINDOW w AS (PARTITION BY g.item_id ORDER BY g.mon ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT item_id, month, 'basis' AS book, CAST(b_closing - b_purchases + b_sales AS DECIMAL(18,4)) AS opening, CAST(b_purchases AS DECIMAL(18,4)) AS purchases,
       CAST(b_sales AS DECIMAL(18,4)) AS sales, CAST(b_closing AS DECIMAL(18,4)) AS closing, CAST(b_purchases - b_sales AS DECIMAL(18,4)) AS net_basis
FROM plan
UNION ALL
SELECT item_id, month, 'flat', CAST((closing - purchases + sales) - (b_closing - b_purchases + b_sales) AS DECIMAL(18,4)),
       CAST(purchases - b_purchases AS DECIMAL(18,4)), CAST(sales - b_sales AS DECIMAL(18,4)), CAST(closing - b_closing AS DECIMAL(18,4)),
       CAST(b_purchases - b_sales AS DECIMAL(18,4))
FROM plan
