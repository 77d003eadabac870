-- Purchase line value: premium lines by flat and basis price, others pro rata of the total.
WITH fb AS (
    SELECT p.*,
           CAST(CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15) THEN p.closed_contracts * pr.contract_tons ELSE p.balance_tons END AS DECIMAL(18,4)) AS flat_tons,
           CAST(CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15) THEN p.open_contracts * pr.contract_tons ELSE 0 END AS DECIMAL(18,4)) AS basis_tons
    FROM purchase_lines p LEFT JOIN products pr ON pr.item_id = p.item_id
)
SELECT purchase_id, line_id,
       CAST(CASE WHEN premium IS NOT NULL AND premium <> 0 THEN flat_tons::DOUBLE * closed_price + basis_tons::DOUBLE * provisional_price
                 ELSE total_amount::DOUBLE * flat_tons / NULLIF(original_tons, 0) END AS DECIMAL(18,4)) AS value
FROM fb
