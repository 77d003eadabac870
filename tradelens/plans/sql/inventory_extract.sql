-- The inventory fact numbered by location, item and date.
SELECT row_number() OVER (ORDER BY location_id, item_id, snapshot_date) AS position,
       location_id, item_id, snapshot_date, tons, value_avg, value_fot, value_cf
FROM (
SELECT snapshot_date, location_id, item_id, version, tons,
       CAST(tons * round(avg_price, 0) AS DECIMAL(18,4)) AS value_avg,
       CAST(tons * round(fot_price, 0) AS DECIMAL(18,4)) AS value_fot,
       CAST(tons * round(cf_price, 0) AS DECIMAL(18,4)) AS value_cf
FROM stock_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
)
