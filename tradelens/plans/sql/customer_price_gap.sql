-- Weighted sale price per customer and item against all customers' price for the item, over the gain table.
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
    SELECT purchase_id, goods_tons,
           CAST(goods / NULLIF(goods_tons, 0) AS DECIMAL(18,4)) AS cif,
           CAST(round(dem / NULLIF(goods_tons, 0), 2) AS DECIMAL(18,2)) AS demurrage,
           CAST(goods / NULLIF(goods_tons, 0) + round(dem / NULLIF(goods_tons, 0), 2) + dis / NULLIF(goods_tons, 0) AS DECIMAL(18,4)) AS fot
    FROM landed
), links AS (
    SELECT DISTINCT s.delivery_id, p.purchase_id
    FROM (SELECT delivery_id, unnest(source_delivery_ids) AS source_id FROM deliveries WHERE action_code IN (1, 11, 12, 14)) s
    JOIN (SELECT delivery_id AS source_id, unnest(order_ids) AS purchase_id FROM deliveries) p ON s.source_id = p.source_id
    WHERE CAST(p.purchase_id AS VARCHAR) LIKE '2000%'
), gs AS (
    SELECT *, CAST(amount_usd AS DECIMAL(18,4)) AS rev, CAST(tons AS DECIMAL(18,4)) AS t4
    FROM ledger WHERE delivery_date >= DATE '2025-01-01' AND NOT COALESCE(sender_id = receiver_id, false)
), j AS (
    SELECT gs.*, l.purchase_id, ld.cif, ld.fot,
           CASE WHEN line_kind = 'Item' AND action_code = 11 THEN rev::DOUBLE / NULLIF(t4, 0) - cif
                WHEN line_kind = 'Item' AND action_code IN (1, 12) THEN rev::DOUBLE / NULLIF(t4, 0) - fot
                ELSE 0 END AS gain,
           row_number() OVER (PARTITION BY l.purchase_id ORDER BY delivery_date NULLS LAST, delivery_id, COALESCE(line_id, -1)) AS rn
    FROM gs JOIN links l USING (delivery_id) JOIN landed2 ld ON ld.purchase_id = l.purchase_id
), direct AS (
    SELECT delivery_id, purchase_id, customer_id, item_id, delivery_date, t4 AS tons, rev AS revenue_usd,
           CAST(CASE WHEN rn = 1 THEN CASE WHEN action_code = 11 THEN cif ELSE fot END END AS DECIMAL(18,4)) AS cost_per_ton,
           CAST(gain AS DECIMAL(18,4)) AS gain_per_ton, CAST(round(gain * t4, 2) AS DECIMAL(18,2)) AS gain_total,
           action_code
    FROM j
), wg AS (
    SELECT delivery_id, max(d_item) AS item_id, max(customer_id) AS customer_id, max(delivery_date) AS delivery_date,
           sum(CASE WHEN line_kind = 'Item' THEN tons END) AS item_tons,
           sum(CAST(amount_usd AS DECIMAL(18,4))) AS revenue,
           sum(CASE WHEN line_kind IS DISTINCT FROM 'Item' THEN CAST(amount_usd AS DECIMAL(18,4)) END) AS extras,
           sum(CASE WHEN line_kind IS DISTINCT FROM 'Item' THEN units END) AS extra_units,
           bool_or(COALESCE(d_price = 0, false)) AS adj
    FROM ledger WHERE COALESCE(is_wh, false) AND delivery_id IS NOT NULL AND NOT COALESCE(sender_id = receiver_id, false) GROUP BY delivery_id
), wp AS (
    SELECT *, (revenue - COALESCE(extras, 0))::DOUBLE / NULLIF(item_tons, 0) AS ip, extras::DOUBLE / NULLIF(extra_units, 0) AS sp FROM wg
), ws AS (
    SELECT delivery_id, item_id, customer_id, CAST(revenue AS DECIMAL(18,4)) AS revenue, delivery_date, CAST(item_tons AS DECIMAL(18,4)) AS item_tons, adj,
           CAST(CASE WHEN adj THEN NULL WHEN ip IS NOT NULL AND sp IS NOT NULL THEN ip + sp ELSE COALESCE(ip, sp) END AS DECIMAL(18,4)) AS total_price
    FROM wp
), mp AS (
    SELECT item_id, date_trunc('month', snapshot_date)::DATE AS month,
           CAST(CASE WHEN weighted_expenses IS NOT NULL AND weighted_expenses <> 0 THEN weighted_expenses ELSE fot_price END AS DECIMAL(18,4)) AS price
    FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY item_id, date_trunc('month', snapshot_date) ORDER BY snapshot_date DESC, version DESC, location_id ASC) = 1
), wgain AS (
    SELECT ws.*, mp.price AS month_price,
           CAST(CASE WHEN adj THEN 0 WHEN mp.price IS NOT NULL THEN round(total_price - (16 + mp.price), 2) END AS DECIMAL(18,2)) AS gpt
    FROM ws LEFT JOIN products pr ON pr.item_id = ws.item_id
    LEFT JOIN mp ON mp.item_id = CASE WHEN pr.master_id IS NOT NULL AND pr.master_id <> 0 THEN pr.master_id ELSE ws.item_id END
              AND mp.month = date_trunc('month', ws.delivery_date)
    WHERE ws.delivery_date >= DATE '2025-01-01'
), fg AS (
    SELECT 'direct' AS branch, delivery_id, purchase_id, customer_id, item_id, delivery_date, tons, revenue_usd, cost_per_ton, gain_per_ton, gain_total FROM direct
    UNION ALL
    SELECT 'warehouse', delivery_id, NULL, customer_id, item_id, delivery_date, item_tons, revenue,
           CAST(16 + month_price AS DECIMAL(18,4)), CAST(gpt AS DECIMAL(18,4)), CAST(CASE WHEN adj THEN 0 ELSE gpt * item_tons END AS DECIMAL(18,2))
    FROM wgain
), per AS (SELECT customer_id, item_id, sum(revenue_usd) AS r, sum(tons) AS t FROM fg GROUP BY ALL),
ov AS (SELECT item_id, sum(revenue_usd)::DOUBLE / NULLIF(sum(tons), 0) AS overall FROM fg GROUP BY item_id)
SELECT customer_id, item_id, r::DOUBLE / NULLIF(t, 0) AS price, overall, r::DOUBLE / NULLIF(t, 0) - overall AS gap
FROM per LEFT JOIN ov USING (item_id)
