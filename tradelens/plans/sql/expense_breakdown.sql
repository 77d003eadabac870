-- Cost and recharges per purchase order and P&L class, per goods ton, and net of recharges.
WITH r AS (
    SELECT rate_date,
           COALESCE(LAST_VALUE(CASE WHEN usd_rate > 0 THEN usd_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS u,
           COALESCE(LAST_VALUE(CASE WHEN eur_rate > 0 THEN eur_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS e
    FROM fx_rates WHERE rate_date IS NOT NULL
    WINDOW w AS (ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1
), nd AS (
    SELECT line_id, invoice_id, issue_date,
           CASE WHEN regexp_full_match(trim(delivery_date), '[0-9]{8}')
                THEN try_strptime(trim(delivery_date), '%Y%m%d')::DATE END AS parsed,
           COALESCE(substr(trim(delivery_date), 1, 4) = '0000', false) AS y0
    FROM invoice_lines
), ndf AS (
    SELECT nd.line_id,
           CASE WHEN nd.y0 THEN nd.issue_date ELSE COALESCE(nd.parsed, f.first_date, nd.issue_date) END AS ddate
    FROM nd JOIN (SELECT invoice_id, min(CASE WHEN NOT y0 THEN parsed END) AS first_date FROM nd GROUP BY invoice_id) f USING (invoice_id)
), wh AS (
    SELECT DISTINCT party_id FROM parties WHERE lower(trim(kind)) = 'warehouse'
), inv AS (
    SELECT i.*, ndf.ddate, d.item_id AS d_item, d.sender_id, d.receiver_id, d.action_code, d.price AS d_price,
           CASE WHEN i.item_id = 0 THEN 'Charge' WHEN i.item_id = d.item_id THEN 'Item' ELSE 'Additional Expense' END AS line_kind
    FROM invoice_lines i JOIN ndf USING (line_id) LEFT JOIN d ON d.delivery_id = i.delivery_id
    WHERE NOT i.is_draft
), inv2 AS (
    SELECT inv.*,
           CASE WHEN line_kind = 'Charge' THEN price_nis WHEN line_kind = 'Item' THEN price_nis * tons
                ELSE price_nis * (tons + units) END AS nis
    FROM inv
), inv_rows AS (
    SELECT 'invoice' AS source, line_id, invoice_id, delivery_id, customer_id, item_id, issue_date AS doc_date,
           ddate AS delivery_date, line_kind, tons, units, nis AS amount_nis,
           CASE WHEN doc_rate IS NOT NULL AND doc_rate <> 0 THEN nis::DOUBLE / doc_rate ELSE nis::DOUBLE / NULLIF(r.u, 0) END AS amount_usd,
           COALESCE(price_nis = 0, false) AS is_adjustment, sender_id, receiver_id, action_code, d_price, d_item
    FROM inv2 LEFT JOIN r ON r.rate_date = inv2.ddate
), od AS (
    SELECT order_id, min(order_date) AS od FROM trade_orders GROUP BY order_id
), waiting AS (
    SELECT d.*, COALESCE(od.od, d.delivery_date) AS vdate
    FROM d LEFT JOIN od ON od.order_id = list_min(d.order_ids)
    WHERE d.status IN (0, 1) AND d.purchase_type_code = 0 AND d.action_code IN (1, 11, 12, 14)
      AND NOT EXISTS (SELECT 1 FROM invoice_lines i WHERE i.delivery_id = d.delivery_id)
), del_rows AS (
    SELECT 'delivery' AS source, NULL::BIGINT AS line_id, NULL::BIGINT AS invoice_id, w.delivery_id, w.receiver_id AS customer_id,
           w.item_id, w.delivery_date AS doc_date, w.delivery_date,
           CASE WHEN w.price > 0 THEN 'Sales' WHEN rv.act IS NULL THEN NULL WHEN rv.act = 'shortage' THEN 'Shortage'
                WHEN rv.act = 'storage' THEN 'Storage' ELSE 'Swap' END AS line_kind,
           w.tons, NULL::DECIMAL(18,4) AS units,
           CASE WHEN w.currency = '$' THEN w.price * w.tons * r.u WHEN w.currency = 'Eur' THEN w.price * w.tons * r.e
                ELSE w.price * w.tons END AS amount_nis,
           CASE WHEN w.currency = '$' THEN (w.price * w.tons)::DOUBLE WHEN w.currency = 'Eur' THEN w.price * w.tons * r.e / NULLIF(r.u, 0)
                ELSE w.price * w.tons / NULLIF(r.u, 0) END AS amount_usd,
           COALESCE(w.price = 0, false) AS is_adjustment, w.sender_id, w.receiver_id, w.action_code, w.price AS d_price,
           w.item_id AS d_item
    FROM waiting w
    LEFT JOIN (SELECT party_id, lower(trim(activity)) AS act FROM parties) rv ON rv.party_id = w.receiver_id
    LEFT JOIN r ON r.rate_date = w.vdate
), ledger AS (
    SELECT u.*, u.sender_id IN (SELECT party_id FROM wh) AS is_wh
    FROM (SELECT * FROM inv_rows UNION ALL SELECT * FROM del_rows) u
),
x AS (
    SELECT * FROM expense_lines WHERE service_code <> 14
    QUALIFY row_number() OVER (PARTITION BY doc_id, line_id) = 1
), c AS (
    SELECT x.*,
           CASE WHEN x.service_code IN (0, 4, 5, 19, 30) OR x.pnl_code = 1010 THEN 'goods'
                WHEN x.pnl_code IS NULL THEN 'none'
                WHEN x.pnl_code = 1201 THEN 'demurrage'
                WHEN x.pnl_code = 2270 THEN 'discharge'
                WHEN x.pnl_code = 1111 THEN 'shortage'
                ELSE 'other' END AS pnl_class,
           x.units::DOUBLE * x.price AS amount,
           r.u, r.e
    FROM x LEFT JOIN r ON r.rate_date = x.doc_date
), g AS (
    SELECT purchase_id, max(value_date) AS gv FROM c WHERE pnl_class = 'goods' AND purchase_id IS NOT NULL GROUP BY purchase_id
), icl AS (
SELECT c.doc_id, c.line_id, c.doc_kind, c.purchase_id, c.item_id, c.pnl_class,
       COALESCE(c.value_date, g.gv, c.doc_date) AS value_date,
       CAST(CASE WHEN c.pnl_class = 'goods' AND c.service_code = 0 THEN COALESCE(pl.received_tons, pl.original_tons) ELSE 0 END AS DECIMAL(18,4)) AS tons,
       CAST(CASE WHEN c.currency = '$' THEN c.amount
                 WHEN c.doc_rate > 0 AND c.currency = 'Eur' THEN c.amount * c.doc_rate / NULLIF(c.u, 0)
                 WHEN c.doc_rate > 0 THEN c.amount / c.doc_rate
                 WHEN c.currency = 'Eur' THEN c.amount * c.e / NULLIF(c.u, 0)
                 ELSE c.amount / NULLIF(c.u, 0) END AS DECIMAL(18,4)) AS amount_usd
FROM c
LEFT JOIN (SELECT DISTINCT purchase_id, line_id, received_tons, original_tons FROM purchase_lines) pl
       ON pl.purchase_id = c.purchase_id AND pl.line_id = c.purchase_line
LEFT JOIN g ON g.purchase_id = c.purchase_id
), landed AS (
    SELECT purchase_id, sum(CASE WHEN pnl_class = 'goods' THEN tons END) AS goods_tons,
           COALESCE(sum(CASE WHEN pnl_class = 'goods' THEN amount_usd END), 0) AS goods,
           COALESCE(sum(CASE WHEN pnl_class = 'demurrage' THEN amount_usd END), 0) AS dem,
           COALESCE(sum(CASE WHEN pnl_class = 'discharge' THEN amount_usd END), 0) AS dis
    FROM icl WHERE doc_kind = 'cost' AND purchase_id IS NOT NULL GROUP BY purchase_id
), landed2 AS (
    SELECT purchase_id, CAST(goods_tons AS DECIMAL(18,4)) AS goods_tons,
           CAST(goods / NULLIF(goods_tons, 0) AS DECIMAL(18,4)) AS cif,
           CAST(round(dem / NULLIF(goods_tons, 0), 2) AS DECIMAL(18,2)) AS demurrage,
           CAST(goods / NULLIF(goods_tons, 0) + round(dem / NULLIF(goods_tons, 0), 2) + dis / NULLIF(goods_tons, 0) AS DECIMAL(18,4)) AS fot
    FROM landed
), sw AS (
    SELECT delivery_id, item_id, sender_id, receiver_id, tons, delivery_date, year(delivery_date) * 12 + month(delivery_date) AS m
    FROM d WHERE price = 0 AND action_code IN (6, 7)
), pu AS (
    SELECT delivery_id, item_id, receiver_id, delivery_date, order_ids, year(delivery_date) * 12 + month(delivery_date) AS m
    FROM d WHERE action_code IN (2, 10) AND delivery_date IS NOT NULL
), matched AS (
    SELECT sw.delivery_id AS swap_id, pu.delivery_id AS pd, pu.order_ids
    FROM sw JOIN pu ON pu.item_id = sw.item_id AND pu.receiver_id = sw.sender_id AND sw.m - pu.m BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY sw.delivery_id ORDER BY pu.delivery_date DESC, pu.delivery_id DESC) = 1
), mp AS (
    SELECT swap_id, list_max(list_filter(order_ids, lambda x: CAST(x AS VARCHAR) LIKE '2000%')) AS purchase_id FROM matched
), unit AS (
    SELECT a.purchase_id, a.all_usd::DOUBLE / NULLIF(l.goods_tons, 0) AS unit_cost
    FROM (SELECT purchase_id, sum(amount_usd) AS all_usd FROM icl WHERE purchase_id IS NOT NULL GROUP BY purchase_id) a
    JOIN landed2 l USING (purchase_id)
), swaps AS (
    SELECT date_trunc('month', sw.delivery_date)::DATE AS month, sw.sender_id, sw.receiver_id, sw.item_id, mp.purchase_id,
           CAST(sum(sw.tons) AS DECIMAL(18,4)) AS tons
    FROM sw LEFT JOIN mp ON mp.swap_id = sw.delivery_id
    WHERE sw.receiver_id NOT IN (950, 951)
    GROUP BY ALL
), swap_rows AS (
    SELECT swaps.*, CAST(unit.unit_cost AS DECIMAL(18,4)) AS unit_cost, CAST(swaps.tons * unit.unit_cost AS DECIMAL(18,4)) AS amount_usd
    FROM swaps LEFT JOIN unit USING (purchase_id)
), fpe AS (
    SELECT 'cost' AS part, doc_id, line_id, purchase_id, item_id, pnl_class, value_date, tons, amount_usd FROM icl WHERE doc_kind = 'cost'
    UNION ALL
    SELECT 'recharge', doc_id, line_id, purchase_id, item_id, pnl_class, value_date, tons, -amount_usd FROM icl WHERE doc_kind = 'recharge'
    UNION ALL
    SELECT 'swap', NULL, NULL, purchase_id, item_id, 'swap', month, tons, amount_usd FROM swap_rows
)
SELECT e.purchase_id, e.pnl_class, CAST(sum(e.amount_usd) AS DECIMAL(18,4)) AS amount_usd,
       sum(e.amount_usd)::DOUBLE / NULLIF(max(l.goods_tons), 0) AS per_ton,
       CAST(sum(CASE WHEN part = 'cost' THEN e.amount_usd ELSE 0 END) - sum(CASE WHEN part = 'recharge' THEN -e.amount_usd ELSE 0 END) AS DECIMAL(18,4)) AS net_of_recharge
FROM fpe e LEFT JOIN landed2 l USING (purchase_id)
WHERE part IN ('cost', 'recharge')
GROUP BY e.purchase_id, e.pnl_class
