-- state_county_reconciliation: reference result in DuckDB SQL over the raw feeds.
WITH cur AS (
    SELECT date, state, fips, cases, deaths, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY date, state
            ORDER BY loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST
        ) AS rn
        FROM states
    )
    WHERE rn = 1
),
ccur AS (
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
ct AS (
    SELECT date, state, CAST(sum(cases) AS BIGINT) AS county_cases, CAST(sum(deaths) AS BIGINT) AS county_deaths
    FROM ccur GROUP BY date, state
)
SELECT coalesce(s.date, c.date) AS date, coalesce(s.state, c.state) AS state,
       s.cases AS state_cases, c.county_cases, s.deaths AS state_deaths, c.county_deaths,
       s.cases - c.county_cases AS case_gap
FROM cur s FULL OUTER JOIN ct c ON s.date = c.date AND s.state = c.state
ORDER BY date DESC, state
