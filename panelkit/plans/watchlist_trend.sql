-- watchlist_trend: reference result in DuckDB SQL over the raw feeds.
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
wl AS (SELECT * FROM (VALUES {{pairs}}) AS t(county, state))
SELECT date, fips, state, county, CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(deaths) AS BIGINT) AS total_deaths
FROM cur WHERE EXISTS (SELECT 1 FROM wl WHERE wl.county = cur.county AND wl.state = cur.state)
GROUP BY date, fips, state, county ORDER BY date DESC, state, county
