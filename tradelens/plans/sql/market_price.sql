-- Market per item and delivery month from the latest quote with a positive minimum on the month's first day.
WITH q AS (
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
), firsts AS (
    SELECT item_id, delivery_date AS delivery_month, quote_date, avg(market_price) AS m
    FROM curve WHERE delivery_date = date_trunc('month', delivery_date) AND min_price > 0 AND quote_date <= DATE '2026-12-31'
    GROUP BY ALL
)
SELECT item_id, delivery_month, quote_date, CAST(round(m, 0) AS DECIMAL(18,0)) AS market
FROM firsts QUALIFY row_number() OVER (PARTITION BY item_id, delivery_month ORDER BY quote_date DESC) = 1
