-- all_states_7day_avg: reference result in DuckDB SQL over the raw feeds.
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
chg AS (
    SELECT date, state, cases - lag(cases) OVER (PARTITION BY state ORDER BY date) AS daily_change
    FROM cur 
),
avg7 AS (
    SELECT date, state, daily_change,
           avg(daily_change) OVER (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_daily_change
    FROM chg
)
SELECT date AS time, state, daily_change, avg_daily_change
FROM avg7 WHERE date BETWEEN {{start}} AND {{end}} ORDER BY time, state
