-- Stock per item on the globally latest snapshot date, with value, mean price and previous month-end tons.
WITH inv AS (
    SELECT snapshot_date, location_id, item_id, tons, tons * round(avg_price, 0) AS value_avg FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), latest AS (SELECT max(snapshot_date) AS d FROM inv WHERE snapshot_date <= DATE '2026-12-31'),
prev AS (SELECT max(snapshot_date) AS d FROM inv WHERE snapshot_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'),
me AS (SELECT item_id, sum(tons) AS month_end_tons FROM inv WHERE snapshot_date = (SELECT d FROM prev) GROUP BY item_id)
SELECT item_id, max(snapshot_date) AS snapshot_date, CAST(sum(tons) AS DECIMAL(18,4)) AS tons, CAST(sum(value_avg) AS DECIMAL(18,4)) AS value_avg,
       sum(value_avg)::DOUBLE / NULLIF(sum(tons), 0) AS mean_price, CAST(max(me.month_end_tons) AS DECIMAL(18,4)) AS month_end_tons
FROM inv LEFT JOIN me USING (item_id) WHERE snapshot_date = (SELECT d FROM latest) GROUP BY item_id
