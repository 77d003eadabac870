-- Sales when priced; otherwise shortage, storage or swap by the receiver's activity.
WITH d AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1)
SELECT d.delivery_id,
       CASE WHEN d.price > 0 THEN 'Sales'
            WHEN rv.act IS NULL THEN NULL
            WHEN rv.act = 'shortage' THEN 'Shortage'
            WHEN rv.act = 'storage' THEN 'Storage'
            ELSE 'Swap' END AS kind,
       CASE WHEN lower(trim(s.kind)) = 'warehouse' THEN s.activity ELSE 'Swap' END AS transaction_type
FROM d
LEFT JOIN (SELECT party_id, lower(trim(activity)) AS act FROM parties) rv ON rv.party_id = d.receiver_id
LEFT JOIN parties s ON s.party_id = d.sender_id
