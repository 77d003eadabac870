-- Flat and basis tons, basis share and priced average of each purchase line.
SELECT p.purchase_id, p.line_id,
       CAST(CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15) THEN p.closed_contracts * pr.contract_tons ELSE p.balance_tons END AS DECIMAL(18,4)) AS flat_tons,
       CAST(CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15) THEN p.open_contracts * pr.contract_tons ELSE 0 END AS DECIMAL(18,4)) AS basis_tons,
       CASE WHEN p.total_contracts > 0 AND p.status IN (10, 15)
            THEN (p.open_contracts + p.in_process_contracts)::DOUBLE / p.total_contracts ELSE 0.0 END AS basis_share,
       CAST(p.futures_price + p.premium AS DECIMAL(18,4)) AS priced_average
FROM purchase_lines p LEFT JOIN products pr ON pr.item_id = p.item_id
