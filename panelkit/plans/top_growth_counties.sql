-- top_growth_counties: reference result in DuckDB SQL over the raw feeds.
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
p AS (
    SELECT date, state, county, fips, cases, lag(cases) OVER (PARTITION BY state, county ORDER BY date) AS previous_day
    FROM cur WHERE date <= {{day}}
),
r AS (
    SELECT state, county, fips, cases, previous_day,
           CAST(round(100 * (cases - previous_day) / NULLIF(1 + previous_day, 0)) AS BIGINT) AS rate_of_change
    FROM p WHERE date = {{day}} AND previous_day IS NOT NULL
)
SELECT *, CAST(row_number() OVER (ORDER BY rate_of_change DESC, cases DESC, state ASC, county ASC) AS INTEGER) AS rank
FROM r WHERE rate_of_change IS NOT NULL
ORDER BY rank LIMIT {{k}}
