-- Count of five 30% drops per customer in supplied, ordered and delivered tons, with a level.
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
), sup AS (SELECT receiver_id AS customer_id, supply_date AS day, tons FROM book),
ord AS (SELECT receiver_id AS customer_id, order_date AS day, tons FROM book),
dl AS (SELECT customer_id, delivery_date AS day, tons FROM ledger WHERE line_kind = 'Item'),
t1 AS (SELECT customer_id, sum(CASE WHEN day BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' THEN tons ELSE 0 END) AS r,
              count(*) FILTER (WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-12-31') AS n,
              sum(CASE WHEN day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN tons ELSE 0 END) AS p FROM sup GROUP BY customer_id),
t2 AS (SELECT customer_id, sum(CASE WHEN day > DATE '2026-12-31' - 90 AND day <= DATE '2026-12-31' THEN tons ELSE 0 END) AS r,
              count(*) FILTER (WHERE day > DATE '2026-12-31' - 90 AND day <= DATE '2026-12-31') AS n,
              sum(CASE WHEN day > DATE '2026-12-31' - 180 AND day <= DATE '2026-12-31' - 90 THEN tons ELSE 0 END) AS p FROM ord GROUP BY customer_id),
t3 AS (SELECT customer_id, sum(CASE WHEN day > DATE '2026-12-31' - 180 AND day <= DATE '2026-12-31' THEN tons ELSE 0 END) AS r,
              count(*) FILTER (WHERE day > DATE '2026-12-31' - 180 AND day <= DATE '2026-12-31') AS n,
              sum(CASE WHEN day > DATE '2026-12-31' - 360 AND day <= DATE '2026-12-31' - 180 THEN tons ELSE 0 END) AS p FROM ord GROUP BY customer_id),
t4 AS (SELECT customer_id, sum(CASE WHEN day > DATE '2026-12-31' - 90 AND day <= DATE '2026-12-31' THEN tons ELSE 0 END) AS r,
              count(*) FILTER (WHERE day > DATE '2026-12-31' - 90 AND day <= DATE '2026-12-31') AS n,
              sum(CASE WHEN day > DATE '2026-12-31' - 180 AND day <= DATE '2026-12-31' - 90 THEN tons ELSE 0 END) AS p FROM dl GROUP BY customer_id),
t5 AS (SELECT customer_id, sum(CASE WHEN day > DATE '2026-12-31' - 180 AND day <= DATE '2026-12-31' THEN tons ELSE 0 END) AS r,
              count(*) FILTER (WHERE day > DATE '2026-12-31' - 180 AND day <= DATE '2026-12-31') AS n,
              sum(CASE WHEN day > DATE '2026-12-31' - 360 AND day <= DATE '2026-12-31' - 180 THEN tons ELSE 0 END) AS p FROM dl GROUP BY customer_id),
allc AS (SELECT customer_id FROM t1 UNION SELECT customer_id FROM t2 UNION SELECT customer_id FROM t4),
j AS (
    SELECT allc.customer_id,
           t1.r AS r1, t1.n AS n1, t1.p AS p1, t2.r AS r2, t2.n AS n2, t2.p AS p2, t3.r AS r3, t3.n AS n3, t3.p AS p3,
           t4.r AS r4, t4.n AS n4, t4.p AS p4, t5.r AS r5, t5.n AS n5, t5.p AS p5
    FROM allc LEFT JOIN t1 USING (customer_id) LEFT JOIN t2 USING (customer_id) LEFT JOIN t3 USING (customer_id)
    LEFT JOIN t4 USING (customer_id) LEFT JOIN t5 USING (customer_id)
), f AS (
    SELECT customer_id,
           CASE WHEN COALESCE(n1, 0) = 0 THEN NULL ELSE r1 < COALESCE(p1, 0) * 0.7 AND COALESCE(p1, 0) > 0 END AS f1,
           CASE WHEN COALESCE(n2, 0) = 0 THEN NULL ELSE r2 < COALESCE(p2, 0) * 0.7 AND COALESCE(p2, 0) > 0 END AS f2,
           CASE WHEN COALESCE(n3, 0) = 0 THEN NULL ELSE r3 < COALESCE(p3, 0) * 0.7 AND COALESCE(p3, 0) > 0 END AS f3,
           CASE WHEN COALESCE(n4, 0) = 0 THEN NULL ELSE r4 < COALESCE(p4, 0) * 0.7 AND COALESCE(p4, 0) > 0 END AS f4,
           CASE WHEN COALESCE(n5, 0) = 0 THEN NULL ELSE r5 < COALESCE(p5, 0) * 0.7 AND COALESCE(p5, 0) > 0 END AS f5,
           greatest(COALESCE(p1, 0), COALESCE(p2, 0), COALESCE(p3, 0), COALESCE(p4, 0), COALESCE(p5, 0)) > 0 AS any_prior
    FROM j
)
SELECT customer_id, CAST((CASE WHEN f1 THEN 1 ELSE 0 END) + (CASE WHEN f2 THEN 1 ELSE 0 END) + (CASE WHEN f3 THEN 1 ELSE 0 END) + (CASE WHEN f4 THEN 1 ELSE 0 END) + (CASE WHEN f5 THEN 1 ELSE 0 END) AS INTEGER) AS drops,
       CASE WHEN (CASE WHEN f1 THEN 1 ELSE 0 END) + (CASE WHEN f2 THEN 1 ELSE 0 END) + (CASE WHEN f3 THEN 1 ELSE 0 END) + (CASE WHEN f4 THEN 1 ELSE 0 END) + (CASE WHEN f5 THEN 1 ELSE 0 END) >= 3 THEN 'red'
            WHEN (CASE WHEN f1 THEN 1 ELSE 0 END) + (CASE WHEN f2 THEN 1 ELSE 0 END) + (CASE WHEN f3 THEN 1 ELSE 0 END) + (CASE WHEN f4 THEN 1 ELSE 0 END) + (CASE WHEN f5 THEN 1 ELSE 0 END) = 2 THEN 'yellow' ELSE 'green' END AS level
FROM f WHERE any_prior
