-- Open basis tons at the latest futures quote of their item and month, found by one lookup per document.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), n AS (
    SELECT *, round(tons / NULLIF(contract_tons, 0)) AS n FROM o
    WHERE deal_type_id = 2 AND contract_tons > 0 AND status IN (1, 2)
), docs AS (
    SELECT 'sale' AS side, order_id AS doc_id, 0 AS line_id, item_id, date_trunc('month', supply_date)::DATE AS contract_month,
           CAST(CASE WHEN n > 0 THEN (n - closed_contracts) * tons / n ELSE greatest(tons - supplied_tons, 0) END AS DECIMAL(18,4)) AS basis_tons,
           premium
    FROM n
    UNION ALL
    SELECT 'purchase', purchase_id, line_id, item_id, date_trunc('month', futures_month)::DATE, open_contracts * p.contract_tons, premium
    FROM purchase_lines LEFT JOIN products p USING (item_id) WHERE total_contracts > 0 AND status IN (10, 15)
), ranked AS (
    SELECT d.*, q.quote_date, q.price AS futures_price
    FROM (SELECT DISTINCT * FROM docs WHERE basis_tons > 0) d
    LEFT JOIN futures_quotes q ON q.item_id = d.item_id AND date_trunc('month', q.contract_month) = d.contract_month
                              AND q.quote_date <= DATE '2026-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY d.side, d.doc_id, d.line_id, d.contract_month, d.basis_tons, d.premium
        ORDER BY d.side = 'purchase' AND COALESCE(q.price, 0) = 0, q.quote_date DESC NULLS LAST, q.price DESC NULLS LAST) = 1
)
SELECT *, basis_tons * (NULLIF(futures_price, 0) + COALESCE(premium, 0)) AS open_value FROM ranked
