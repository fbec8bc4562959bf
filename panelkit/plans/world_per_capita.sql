-- world_per_capita: reference result in DuckDB SQL over the raw feeds.
WITH inhabitants AS (
    SELECT country, CAST(sum(population) AS BIGINT) AS population FROM (SELECT DISTINCT * FROM world_static_data) GROUP BY country
),
totals AS (
    SELECT date, country, CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(deaths) AS BIGINT) AS total_deaths
    FROM (SELECT DISTINCT * FROM world) GROUP BY date, country
)
SELECT date, t.country, total_cases, total_deaths, population,
       total_cases / NULLIF(population, 0) AS per_capita_cases, total_deaths / NULLIF(population, 0) AS per_capita_deaths
FROM totals t LEFT JOIN inhabitants i ON i.country = t.country
ORDER BY date DESC, t.country
