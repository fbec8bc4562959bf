-- country_today_yesterday: reference result in DuckDB SQL over the raw feeds.
WITH pairs AS (SELECT DISTINCT date, cases FROM world WHERE country = {{country}})
SELECT date, cases, lag(cases) OVER (ORDER BY date, cases) AS yesterday
FROM pairs ORDER BY date DESC, cases DESC
