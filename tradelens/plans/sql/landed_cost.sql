-- Landed cost per purchase order over cost documents (doc_kind cost).
WITH icl AS (
    WITH r AS (
        SELECT rate_date,
               COALESCE(LAST_VALUE(CASE WHEN usd_rate > 0 THEN usd_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS u,
               COALESCE(LAST_VALUE(CASE WHEN eur_rate > 0 THEN eur_rate END IGNORE NULLS) OVER w, 0)::DOUBLE AS e
        FROM fx_rates WHERE rate_date IS NOT NULL
        WINDOW w AS (ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ), x AS (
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
    )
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
), k AS (
    SELECT purchase_id,
           sum(CASE WHEN pnl_class = 'goods' THEN tons END) AS goods_tons,
           COALESCE(sum(CASE WHEN pnl_class = 'goods' THEN amount_usd END), 0) AS goods,
           COALESCE(sum(CASE WHEN pnl_class = 'demurrage' THEN amount_usd END), 0) AS dem,
           COALESCE(sum(CASE WHEN pnl_class = 'shortage' THEN amount_usd END), 0) AS short,
           COALESCE(sum(CASE WHEN pnl_class = 'other' THEN amount_usd END), 0) AS oth,
           COALESCE(sum(CASE WHEN pnl_class = 'discharge' THEN amount_usd END), 0) AS dis,
           min(value_date) AS value_date
    FROM icl WHERE doc_kind = 'cost' AND purchase_id IS NOT NULL GROUP BY purchase_id
)
SELECT purchase_id,
       CAST(goods_tons AS DECIMAL(18,4)) AS goods_tons,
       CAST(goods / NULLIF(goods_tons, 0) AS DECIMAL(18,4)) AS cif,
       CAST(round(dem / NULLIF(goods_tons, 0), 2) AS DECIMAL(18,2)) AS demurrage,
       CAST(round(short / NULLIF(goods_tons, 0), 2) AS DECIMAL(18,2)) AS shortage,
       CAST(round(oth / NULLIF(goods_tons, 0), 2) AS DECIMAL(18,2)) AS other,
       CAST(dis AS DECIMAL(18,4)) AS discharge_total,
       CAST(goods / NULLIF(goods_tons, 0) + round(dem / NULLIF(goods_tons, 0), 2) + dis / NULLIF(goods_tons, 0) AS DECIMAL(18,4)) AS fot,
       value_date
FROM k
