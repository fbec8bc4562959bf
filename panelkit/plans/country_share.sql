-- country_share: reference result in DuckDB SQL over the raw feeds.
WITH wd AS (SELECT DISTINCT * FROM world),
daily AS (SELECT date, sum(cases) AS total FROM wd GROUP BY date),
mine AS (SELECT DISTINCT date, cases FROM wd WHERE country = {{country}})
SELECT m.date, 100 * m.cases / NULLIF(d.total, 0) AS percentage
FROM mine m LEFT JOIN daily d USING (date) ORDER BY m.date DESC, m.cases DESC
