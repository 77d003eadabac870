-- Customers without supply since October who were regular last year, and those 20 % or more below last year's tons.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM trade_orders)
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY version_date DESC NULLS LAST, day_version DESC NULLS LAST) = 1
), c AS (
    SELECT receiver_id AS customer_id,
           count(DISTINCT month(supply_date)) FILTER (WHERE year(supply_date) = 2025) AS active_months,
           max(supply_date) AS last_supply,
           COALESCE(sum(tons) FILTER (WHERE year(order_date) = 2026), 0) AS tons_ytd,
           COALESCE(sum(tons) FILTER (WHERE year(order_date) = 2025), 0) AS tons_last_year
    FROM o WHERE status <> 3 AND tons > 0 GROUP BY receiver_id
), f AS (
    SELECT *, active_months >= 3 AND last_supply <= DATE '2026-10-31' AS lost,
           tons_last_year > 0 AND tons_ytd <= 0.8 * tons_last_year AS declining
    FROM c
)
SELECT customer_id, COALESCE(lost, false) AS lost, declining, active_months, last_supply, tons_ytd, tons_last_year,
       tons_ytd::DOUBLE / NULLIF(tons_last_year, 0) - 1 AS change
FROM f WHERE lost OR declining
