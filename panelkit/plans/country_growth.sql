-- country_growth: countries and provinces added up separately, in DuckDB SQL over the raw feed.
WITH w AS (SELECT DISTINCT * FROM world),
place AS (
    SELECT date, country, NULL AS province, 'country' AS level, sum(cases) AS cases FROM w GROUP BY date, country
    UNION ALL
    SELECT date, country, province, 'province', sum(cases) FROM w WHERE province IS NOT NULL GROUP BY date, country, province
),
lagged AS (
    SELECT *, lag(cases) OVER (PARTITION BY level, country, province ORDER BY date) AS previous_day FROM place
)
SELECT date AS "time", country, province, CAST(cases AS BIGINT) AS cases, CAST(previous_day AS BIGINT) AS previous_day,
       CAST(cases - previous_day AS BIGINT) AS daily_change,
       CAST(round(100.0 * (cases - previous_day) / NULLIF(1 + previous_day, 0)) AS BIGINT) AS rate_of_change
FROM lagged
ORDER BY "time" DESC, rate_of_change DESC NULLS FIRST
