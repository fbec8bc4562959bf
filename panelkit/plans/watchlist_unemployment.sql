-- watchlist_unemployment: reference result in DuckDB SQL over the raw feeds.
WITH wl AS (SELECT * FROM (VALUES {{pairs}}) AS t(county, state)),
cohort AS (
    SELECT DISTINCT fips FROM counties c
    WHERE fips IS NOT NULL AND EXISTS (SELECT 1 FROM wl WHERE wl.county = c.county AND wl.state = c.state)
)
SELECT time_bucket(INTERVAL '30 days', date) AS time, 100 * sum(unemployed) / NULLIF(sum(population), 0) AS value
FROM (SELECT DISTINCT * FROM employment) e
WHERE fips IN (SELECT fips FROM cohort)
GROUP BY date ORDER BY date
