-- Daily rates with 0 or null replaced by the last earlier positive rate (0 before any).
SELECT rate_date,
       CAST(COALESCE(LAST_VALUE(CASE WHEN usd_rate > 0 THEN usd_rate END IGNORE NULLS) OVER w, 0) AS DECIMAL(18,4)) AS usd_rate,
       CAST(COALESCE(LAST_VALUE(CASE WHEN eur_rate > 0 THEN eur_rate END IGNORE NULLS) OVER w, 0) AS DECIMAL(18,4)) AS eur_rate
FROM fx_rates
WHERE rate_date IS NOT NULL
WINDOW w AS (ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
