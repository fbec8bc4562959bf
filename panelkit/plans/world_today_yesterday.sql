-- world_today_yesterday: reference result in DuckDB SQL over the raw feeds.
WITH wd AS (SELECT DISTINCT * FROM world),
grp AS (SELECT date, cases, CAST(sum(cases) AS BIGINT) AS today FROM wd GROUP BY date, cases)
SELECT date, today, lag(cases) OVER (ORDER BY date, cases) AS yesterday
FROM grp ORDER BY date DESC, cases DESC
