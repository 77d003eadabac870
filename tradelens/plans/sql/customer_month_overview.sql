-- Ordered, executed, invoiced and received amounts per customer and month, each fact aggregated on its own.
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
), m AS (
    SELECT *, CASE WHEN due_date < DATE '2026-12-31' THEN least(matched_amount, amount) ELSE 0 END AS a FROM pay WHERE invoice_id IS NOT NULL
), applied AS (
    SELECT invoice_id, receipt_id, instalment_no, due_date, customer_id,
           CASE WHEN matched_amount = a AND a = lag(a) OVER (PARTITION BY invoice_id, receipt_id ORDER BY instalment_no) THEN 0 ELSE a END AS applied
    FROM m
), paid AS (
    SELECT invoice_id, sum(applied) AS paid FROM applied GROUP BY invoice_id
), settle AS (
    SELECT 3 AS stage, i.invoice_id AS doc_id, 0::BIGINT AS line_no, i.customer_id, i.issue_date AS doc_date, i.due_date,
           CAST(i.amount AS DECIMAL(18,4)) AS amount_nis, CAST(COALESCE(p.paid, 0) AS DECIMAL(18,4)) AS paid_nis, NULL::DATE AS pay_date
    FROM invoices i LEFT JOIN paid p USING (invoice_id)
    WHERE round(i.amount - COALESCE(p.paid, 0), 0) <> 0
    UNION ALL
    SELECT 4, a.receipt_id, a.instalment_no, COALESCE(i.customer_id, a.customer_id), i.issue_date, i.due_date,
           CAST(a.applied AS DECIMAL(18,4)), CAST(a.applied AS DECIMAL(18,4)), a.due_date
    FROM applied a JOIN invoices i USING (invoice_id) WHERE a.applied > 0
    UNION ALL
    SELECT 5, receipt_id, instalment_no, customer_id, issue_date, due_date, CAST(amount AS DECIMAL(18,4)), 0, NULL
    FROM pay WHERE lower(trim(method)) = 'cheque' AND due_date >= DATE '2026-12-31'
), recv AS (
    SELECT stage, doc_id,
           (row_number() OVER (PARTITION BY stage, doc_id ORDER BY exposure_nis DESC NULLS LAST, doc_date) - 1)::BIGINT AS line_no,
           cc.customer_id, doc_date, (last_day(doc_date) + COALESCE(pt.terms_days, 0)::INTEGER) AS due_date,
           debt_nis AS amount_nis, 0::DECIMAL(18,4) AS paid_nis, NULL::DATE AS pay_date
    FROM cc LEFT JOIN (SELECT party_id, terms_days FROM parties) pt ON pt.party_id = cc.customer_id
    UNION ALL
    SELECT * FROM settle
), fr AS (
    SELECT stage, doc_id, line_no, customer_id, doc_date, due_date, amount_nis, paid_nis,
           CAST(CASE WHEN paid_nis = amount_nis THEN amount_nis ELSE amount_nis - paid_nis END AS DECIMAL(18,4)) AS open_amount,
           CAST(CASE WHEN stage = 4 THEN pay_date - due_date ELSE DATE '2026-12-31' - due_date END AS INTEGER) AS delay_days
    FROM recv
), fact AS (
    SELECT *, delay_days > 0 AS is_late,
           CASE WHEN delay_days <= 0 THEN 'current' WHEN delay_days <= 7 THEN '1-7' WHEN delay_days <= 30 THEN '8-30'
                WHEN delay_days <= 60 THEN '31-60' WHEN delay_days <= 120 THEN '61-120' WHEN delay_days > 120 THEN 'over' END AS bucket
    FROM fr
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
), st AS (
    SELECT receiver_id AS customer_id, date_trunc('month', order_date)::DATE AS month, tons AS ot, value_usd AS ov,
           NULL::DECIMAL(18,4) AS et, NULL::DECIMAL(18,4) AS inv, NULL::DECIMAL(18,4) AS rec FROM book
    UNION ALL
    SELECT customer_id, date_trunc('month', delivery_date)::DATE, NULL, NULL,
           CASE WHEN line_kind = 'Item' THEN tons END, CASE WHEN source = 'invoice' THEN CAST(amount_nis AS DECIMAL(18,4)) END, NULL FROM ledger
    UNION ALL
    SELECT customer_id, date_trunc('month', due_date)::DATE, NULL, NULL, NULL, NULL, applied FROM applied WHERE applied > 0
)
SELECT customer_id, month, CAST(sum(ot) AS DECIMAL(18,4)) AS ordered_tons, CAST(sum(ov) AS DECIMAL(18,4)) AS ordered_value_usd,
       CAST(sum(et) AS DECIMAL(18,4)) AS executed_tons, CAST(sum(inv) AS DECIMAL(18,4)) AS invoiced_nis, CAST(sum(rec) AS DECIMAL(18,4)) AS received_nis
FROM st GROUP BY customer_id, month
