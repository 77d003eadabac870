-- Deal price per item, order day and supply month against the band quoted that day for the month's first day.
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
), q AS (
    SELECT item_id, quote_date, max(min_price_1) AS min_price_1, max(max_price_1) AS max_price_1, max(min_price_2) AS min_price_2, max(max_price_2) AS max_price_2, max(min_price_3) AS min_price_3, max(max_price_3) AS max_price_3, max(min_price_4) AS min_price_4, max(max_price_4) AS max_price_4, max(min_price_5) AS min_price_5, max(max_price_5) AS max_price_5, max(min_price_6) AS min_price_6, max(max_price_6) AS max_price_6, max(min_price_7) AS min_price_7, max(max_price_7) AS max_price_7, max(min_price_8) AS min_price_8, max(max_price_8) AS max_price_8, max(min_price_9) AS min_price_9, max(max_price_9) AS max_price_9, max(min_price_10) AS min_price_10, max(max_price_10) AS max_price_10, max(min_price_11) AS min_price_11, max(max_price_11) AS max_price_11, max(min_price_12) AS min_price_12, max(max_price_12) AS max_price_12 FROM price_quotes GROUP BY item_id, quote_date
), l AS (
    SELECT item_id, quote_date, 1 AS n, 'min' AS side, min_price_1 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 1 AS n, 'max' AS side, max_price_1 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 2 AS n, 'min' AS side, min_price_2 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 2 AS n, 'max' AS side, max_price_2 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 3 AS n, 'min' AS side, min_price_3 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 3 AS n, 'max' AS side, max_price_3 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 4 AS n, 'min' AS side, min_price_4 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 4 AS n, 'max' AS side, max_price_4 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 5 AS n, 'min' AS side, min_price_5 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 5 AS n, 'max' AS side, max_price_5 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 6 AS n, 'min' AS side, min_price_6 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 6 AS n, 'max' AS side, max_price_6 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 7 AS n, 'min' AS side, min_price_7 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 7 AS n, 'max' AS side, max_price_7 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 8 AS n, 'min' AS side, min_price_8 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 8 AS n, 'max' AS side, max_price_8 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 9 AS n, 'min' AS side, min_price_9 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 9 AS n, 'max' AS side, max_price_9 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 10 AS n, 'min' AS side, min_price_10 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 10 AS n, 'max' AS side, max_price_10 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 11 AS n, 'min' AS side, min_price_11 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 11 AS n, 'max' AS side, max_price_11 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 12 AS n, 'min' AS side, min_price_12 AS price FROM q
    UNION ALL SELECT item_id, quote_date, 12 AS n, 'max' AS side, max_price_12 AS price FROM q
), l2 AS (
    SELECT item_id, quote_date, side, (date_trunc('month', quote_date) + to_months(n - 1))::DATE AS delivery_month, price
    FROM l WHERE price IS NOT NULL
), filled AS (
    SELECT *, CASE WHEN price = 0 THEN LAST_VALUE(CASE WHEN price <> 0 THEN price END IGNORE NULLS)
                   OVER (PARTITION BY item_id, side, delivery_month ORDER BY quote_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              ELSE price END AS p
    FROM l2
), wide AS (
    SELECT item_id, quote_date, delivery_month, max(CASE WHEN side = 'min' THEN p END) AS min_price, max(CASE WHEN side = 'max' THEN p END) AS max_price
    FROM filled GROUP BY ALL HAVING max(CASE WHEN side = 'min' THEN p END) IS NOT NULL OR max(CASE WHEN side = 'max' THEN p END) IS NOT NULL
), curve AS (
    SELECT item_id, quote_date, d::DATE AS delivery_date, CAST(min_price AS DECIMAL(18,4)) AS min_price, CAST(max_price AS DECIMAL(18,4)) AS max_price,
           CAST((min_price + max_price) / 2 AS DECIMAL(18,4)) AS market_price
    FROM wide, range(greatest(quote_date, delivery_month), least(last_day(delivery_month), DATE '2027-12-31') + 1, INTERVAL 1 DAY) t(d)
    WHERE greatest(quote_date, delivery_month) <= least(last_day(delivery_month), DATE '2027-12-31')
), quoted AS (SELECT DISTINCT item_id, quote_date FROM price_quotes),
g AS (
    SELECT b.item_id, b.order_date, date_trunc('month', b.supply_date)::DATE AS supply_month, sum(b.value_usd)::DOUBLE / NULLIF(sum(b.tons), 0) AS price
    FROM book b WHERE EXISTS (SELECT 1 FROM quoted q WHERE q.item_id = b.item_id AND q.quote_date = b.order_date)
    GROUP BY ALL
)
SELECT g.item_id, g.order_date, g.supply_month, g.price, c.min_price, c.max_price,
       CAST(CASE WHEN c.min_price IS NULL OR c.max_price IS NULL OR g.price IS NULL THEN NULL
                 WHEN g.price <= c.min_price THEN 0 WHEN g.price >= c.max_price THEN 2 ELSE 1 END AS INTEGER) AS band_position
FROM g LEFT JOIN curve c ON c.item_id = g.item_id AND c.quote_date = g.order_date AND c.delivery_date = g.supply_month
