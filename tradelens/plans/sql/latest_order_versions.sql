-- All rows tied on the greatest (version_date, day_version) of each order.
SELECT order_id, version_date, day_version, price, premium, closed_price, provisional_price, cf_price, fot_price
FROM (SELECT DISTINCT * FROM trade_orders)
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
