-- Each customer's invoices and receipts in date order with the running balance.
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
), asof_rate AS (
    SELECT arg_max(u, rate_date) AS u, arg_max(e, rate_date) AS e FROM r WHERE rate_date <= DATE '2026-12-31'
), lo AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), cc AS (
    SELECT stage, doc_id, customer_id, doc_date,
           CAST(CASE WHEN currency = '$' THEN value * asof_rate.u WHEN currency = 'Eur' THEN value * asof_rate.e ELSE value END AS DECIMAL(18,4)) AS exposure_nis,
           CAST(CASE WHEN currency = '$' THEN value * asof_rate.u WHEN currency = 'Eur' THEN value * asof_rate.e ELSE value END * 1.18 AS DECIMAL(18,4)) AS debt_nis
    FROM (
        SELECT 1 AS stage, order_id AS doc_id, receiver_id AS customer_id, order_date AS doc_date,
               greatest(tons - supplied_tons, 0) * price AS value, currency
        FROM lo WHERE status IN (1, 2)
        UNION ALL
        SELECT 2, delivery_id, receiver_id, delivery_date, tons * price, currency
        FROM d WHERE status IN (0, 1) AND purchase_type_code = 0 AND price > 0 AND action_code NOT IN (2, 6, 7, 9, 10)
          AND NOT EXISTS (SELECT 1 FROM invoice_lines i WHERE i.delivery_id = d.delivery_id)
    ) v, asof_rate
), invoices AS (
    SELECT il.invoice_id, max(il.customer_id) AS customer_id, min(il.issue_date) AS issue_date, min(il.due_date) AS due_date,
           COALESCE(sum(CAST(l.amount_nis AS DECIMAL(18,4))), 0) + COALESCE(sum(il.vat_amount), 0) AS amount
    FROM invoice_lines il LEFT JOIN ledger l ON l.source = 'invoice' AND l.line_id = il.line_id
    WHERE NOT il.is_draft GROUP BY il.invoice_id
), pay AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY receipt_id, instalment_no) = 1
), entries AS (
    SELECT customer_id, issue_date AS entry_date, 'invoice' AS kind, invoice_id AS doc_id, 0::BIGINT AS line_no, CAST(amount AS DECIMAL(18,4)) AS amount
    FROM invoices WHERE issue_date <= DATE '2026-12-31'
    UNION ALL
    SELECT customer_id, due_date, 'receipt', receipt_id, instalment_no, CAST(-amount AS DECIMAL(18,4)) FROM pay WHERE due_date < DATE '2026-12-31'
)
SELECT customer_id, row_number() OVER w AS entry_no, entry_date, kind, doc_id, line_no, amount, sum(amount) OVER w AS balance
FROM entries WINDOW w AS (PARTITION BY customer_id ORDER BY entry_date, kind, doc_id, line_no)
