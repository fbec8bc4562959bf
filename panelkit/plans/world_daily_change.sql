-- world_daily_change: reference result in DuckDB SQL over the raw feeds.
WITH wd AS (SELECT DISTINCT * FROM world),
daily AS (SELECT date, CAST(sum(cases) AS BIGINT) AS total_cases FROM wd GROUP BY date)
SELECT date, total_cases, lag(total_cases) OVER (ORDER BY date) AS previous_total,
       total_cases - lag(total_cases) OVER (ORDER BY date) AS daily_change
FROM daily ORDER BY date DESC
