-- Applied amount per instalment: min(matched, amount) when due before as_of, zero when that
-- equals the matched amount and the previous instalment's figure.
WITH p AS (
    SELECT * FROM payments WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_id, instalment_no) = 1
), m AS (
    SELECT *, CASE WHEN due_date < DATE '2026-12-31' THEN least(matched_amount, amount) ELSE 0 END AS a FROM p
), l AS (
    SELECT *, lag(a) OVER (PARTITION BY invoice_id, receipt_id ORDER BY instalment_no) AS prev FROM m
)
SELECT invoice_id, receipt_id, instalment_no, due_date,
       CAST(CASE WHEN matched_amount = a AND a = prev THEN 0 ELSE a END AS DECIMAL(18,4)) AS applied
FROM l
