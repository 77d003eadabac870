-- Charge lines (item 0) tagged by the keywords their text contains.
WITH l AS (
    SELECT line_id, invoice_id, regexp_replace(lower(text), '\s+', ' ', 'g') AS t
    FROM invoice_lines WHERE item_id = 0
)
SELECT line_id, invoice_id, 9990 AS charge_code FROM l WHERE t LIKE '%interest%'
UNION ALL
SELECT line_id, invoice_id, 9991 FROM l WHERE t LIKE '%freight%'
UNION ALL
SELECT line_id, invoice_id, 9992 FROM l WHERE t LIKE '%fx difference%' OR t LIKE '%exchange rate difference%'
