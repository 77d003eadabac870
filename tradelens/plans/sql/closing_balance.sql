-- Tons on the last snapshot date of each month, per item and location (top versions).
WITH inv AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
)
SELECT item_id, location_id, date_trunc('month', snapshot_date)::DATE AS month, snapshot_date, tons
FROM inv
QUALIFY row_number() OVER (PARTITION BY item_id, location_id, date_trunc('month', snapshot_date) ORDER BY snapshot_date DESC) = 1
