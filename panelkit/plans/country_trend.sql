-- country_trend: reference result in DuckDB SQL over the raw feeds.
WITH wd AS (SELECT DISTINCT * FROM world)
SELECT date, country, latitude, longitude, CAST(sum(cases) AS BIGINT) AS total_cases,
       CAST(sum(recovered) AS BIGINT) AS total_recovered, CAST(sum(deaths) AS BIGINT) AS total_deaths
FROM wd GROUP BY date, country, latitude, longitude ORDER BY date DESC, country ASC
