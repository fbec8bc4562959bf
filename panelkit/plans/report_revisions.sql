-- report_revisions: reference result in DuckDB SQL over the raw feeds.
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
    SELECT date, state, county, fips, cases, lag(cases) OVER (PARTITION BY state, county ORDER BY date) AS previous_cases
    FROM cur
)
SELECT date, state, county, fips, previous_cases, cases, previous_cases - cases AS "drop"
FROM p WHERE cases < previous_cases ORDER BY date DESC, "drop" DESC, state, county
