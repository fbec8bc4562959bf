-- hotspot_deaths: reference result in DuckDB SQL over the raw feeds.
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
)
SELECT date AS time, state, deaths FROM cur WHERE state IN {{names}} ORDER BY time DESC, state ASC
