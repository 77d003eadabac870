-- Open sales and purchases per item and supply month with running totals.
WITH lo AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), s AS (
    SELECT item_id, date_trunc('month', supply_date)::DATE AS month,
           sum(CASE WHEN status = 1 THEN tons WHEN status = 2 THEN greatest(tons - supplied_tons, 0) END) AS open_sales
    FROM lo WHERE status IN (1, 2) AND supply_date IS NOT NULL GROUP BY ALL
), p AS (
    SELECT item_id, date_trunc('month', supply_from)::DATE AS month, sum(balance_tons) AS open_purchases
    FROM purchase_lines WHERE status BETWEEN 10 AND 29 AND supply_from IS NOT NULL AND balance_tons IS NOT NULL GROUP BY ALL
), b AS (
    SELECT COALESCE(s.item_id, p.item_id) AS item_id, COALESCE(s.month, p.month) AS month,
           COALESCE(open_sales, 0) AS open_sales, COALESCE(open_purchases, 0) AS open_purchases
    FROM s FULL JOIN p ON s.item_id = p.item_id AND s.month = p.month
)
SELECT item_id, month, CAST(open_sales AS DECIMAL(18,4)) AS open_sales, CAST(open_purchases AS DECIMAL(18,4)) AS open_purchases,
       CAST(sum(open_sales) OVER w AS DECIMAL(18,4)) AS cum_sales, CAST(sum(open_purchases) OVER w AS DECIMAL(18,4)) AS cum_purchases
FROM b WINDOW w AS (PARTITION BY item_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
