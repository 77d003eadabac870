-- Stock on the latest date by location, locations under 350 tons merged into OTHER.
WITH inv AS (
    SELECT snapshot_date, location_id, item_id, tons FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, item_id ORDER BY version DESC) = 1
), on_ AS (SELECT * FROM inv WHERE snapshot_date = (SELECT max(snapshot_date) FROM inv WHERE snapshot_date <= DATE '2026-12-31')),
loc AS (SELECT location_id, sum(tons) AS lt FROM on_ GROUP BY location_id)
SELECT CASE WHEN loc.lt < 350 THEN 'OTHER' ELSE COALESCE(trim(p.name), CAST(on_.location_id AS VARCHAR)) END AS location, on_.item_id,
       CAST(sum(on_.tons) AS DECIMAL(18,4)) AS tons
FROM on_ JOIN loc USING (location_id) LEFT JOIN parties p ON p.party_id = on_.location_id
GROUP BY ALL
