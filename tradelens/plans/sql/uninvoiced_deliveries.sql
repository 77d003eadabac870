-- Deliveries in status 0 or 1, purchase type 0, named by no invoice line.
SELECT delivery_id, delivery_date, receiver_id, item_id, tons, price, currency, status
FROM (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1) d
WHERE status IN (0, 1) AND purchase_type_code = 0
  AND NOT EXISTS (SELECT 1 FROM invoice_lines i WHERE i.delivery_id = d.delivery_id)
