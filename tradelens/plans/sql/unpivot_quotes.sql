-- One row per distinct quote, side and delivery month; null cells dropped.
WITH q AS (SELECT DISTINCT * FROM price_quotes), l AS (
    SELECT item_id, quote_date, unit, 1 AS n, 'min' AS side, min_price_1 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 1 AS n, 'max' AS side, max_price_1 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 2 AS n, 'min' AS side, min_price_2 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 2 AS n, 'max' AS side, max_price_2 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 3 AS n, 'min' AS side, min_price_3 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 3 AS n, 'max' AS side, max_price_3 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 4 AS n, 'min' AS side, min_price_4 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 4 AS n, 'max' AS side, max_price_4 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 5 AS n, 'min' AS side, min_price_5 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 5 AS n, 'max' AS side, max_price_5 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 6 AS n, 'min' AS side, min_price_6 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 6 AS n, 'max' AS side, max_price_6 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 7 AS n, 'min' AS side, min_price_7 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 7 AS n, 'max' AS side, max_price_7 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 8 AS n, 'min' AS side, min_price_8 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 8 AS n, 'max' AS side, max_price_8 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 9 AS n, 'min' AS side, min_price_9 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 9 AS n, 'max' AS side, max_price_9 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 10 AS n, 'min' AS side, min_price_10 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 10 AS n, 'max' AS side, max_price_10 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 11 AS n, 'min' AS side, min_price_11 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 11 AS n, 'max' AS side, max_price_11 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 12 AS n, 'min' AS side, min_price_12 AS price FROM q
    UNION ALL SELECT item_id, quote_date, unit, 12 AS n, 'max' AS side, max_price_12 AS price FROM q
)
SELECT DISTINCT item_id, quote_date, side,
       (date_trunc('month', quote_date) + to_months(n - 1))::DATE AS delivery_month,
       CAST(price AS DECIMAL(18,4)) AS price, upper(trim(unit)) AS unit
FROM l WHERE price IS NOT NULL
