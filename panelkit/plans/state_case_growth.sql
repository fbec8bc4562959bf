-- state_case_growth: reference result in DuckDB SQL over the raw feeds.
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
g AS (
    SELECT date, state, cases, lag(cases) OVER (PARTITION BY state ORDER BY date) AS previous_day
    FROM cur WHERE date >= {{as_of}} - 10
)
SELECT date AS day, state, cases, previous_day,
       CAST(round(100 * (cases - previous_day) / NULLIF(previous_day, 0)) AS BIGINT) AS rate_of_change
FROM g ORDER BY day DESC, rate_of_change DESC NULLS FIRST
