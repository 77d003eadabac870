-- Days from each sale delivery to the first live invoice line that names it.
WITH d AS (
    SELECT * FROM deliveries WHERE action_code IN (1, 11, 12, 14) AND status IS DISTINCT FROM 9
    QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1
), i AS (SELECT delivery_id, min(issue_date) AS first_invoice FROM invoice_lines WHERE NOT is_draft GROUP BY delivery_id)
SELECT delivery_id, receiver_id AS customer_id, item_id, delivery_date, tons, first_invoice, first_invoice - delivery_date AS days
FROM d LEFT JOIN i USING (delivery_id)
