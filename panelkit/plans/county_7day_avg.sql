-- county_7day_avg: reference result in DuckDB SQL over the raw feeds.
WITH cur AS (
    SELECT date, county, state, fips, cases, deaths, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY date, state, county
            ORDER BY loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST
        ) AS rn
        FROM counties
    )
    WHERE rn = 1
),
inc AS (
    SELECT *, cases - lag(cases) OVER (PARTITION BY state, county ORDER BY date) AS new_cases,
           deaths - lag(deaths) OVER (PARTITION BY state, county ORDER BY date) AS new_deaths
    FROM cur
)
SELECT date, state, county, new_cases,
       avg(new_cases) OVER (PARTITION BY state, county ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_new_cases
FROM inc
