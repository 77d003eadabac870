-- Latest purchase (action 2, 10) of the swap's item received by the lending party
-- (the swap's sender) in the swap's month or up to three calendar months before.
WITH d AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1),
sw AS (
    SELECT delivery_id, item_id, sender_id, year(delivery_date) * 12 + month(delivery_date) AS m
    FROM d WHERE price = 0 AND action_code IN (6, 7)
), pu AS (
    SELECT delivery_id, item_id, receiver_id, delivery_date, year(delivery_date) * 12 + month(delivery_date) AS m
    FROM d WHERE action_code IN (2, 10) AND delivery_date IS NOT NULL
)
SELECT sw.delivery_id AS swap_delivery_id, sw.item_id, pu.delivery_id AS purchase_delivery_id,
       CAST(sw.m - pu.m AS INTEGER) AS months_back
FROM sw JOIN pu ON pu.item_id = sw.item_id AND pu.receiver_id = sw.sender_id AND sw.m - pu.m BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY sw.delivery_id ORDER BY pu.delivery_date DESC, pu.delivery_id DESC) = 1
