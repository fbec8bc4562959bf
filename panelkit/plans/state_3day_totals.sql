-- state_3day_totals: reference result in DuckDB SQL over the raw feeds.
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
SELECT state, time_bucket(INTERVAL '3 days', date) AS day, CAST(sum(cases) AS BIGINT) AS cases,
       CAST(sum(deaths) AS BIGINT) AS deaths
FROM cur GROUP BY state, day ORDER BY day, state
