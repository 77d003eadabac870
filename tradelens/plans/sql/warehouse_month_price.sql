-- Per item and month: the month's last snapshot date, highest version, smallest location.
SELECT item_id, date_trunc('month', snapshot_date)::DATE AS month,
       CAST(CASE WHEN weighted_expenses IS NOT NULL AND weighted_expenses <> 0 THEN weighted_expenses ELSE fot_price END AS DECIMAL(18,4)) AS price
FROM stock_snapshots
QUALIFY row_number() OVER (PARTITION BY item_id, date_trunc('month', snapshot_date)
                           ORDER BY snapshot_date DESC, version DESC, location_id ASC) = 1
