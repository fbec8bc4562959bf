-- counties_as_known_at: reference result in DuckDB SQL over the raw feeds.
WITH cur AS (
    SELECT date, county, state, fips, cases, deaths, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY date, state, county
            ORDER BY loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST
        ) AS rn
        FROM counties WHERE loaded_at <= {{known_at}}
    )
    WHERE rn = 1
)
SELECT * FROM cur
