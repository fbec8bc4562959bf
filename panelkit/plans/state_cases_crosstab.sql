-- state_cases_crosstab: reference result in DuckDB SQL over the raw feeds.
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
SELECT state,
       max(CASE WHEN {{as_of}} - date = 0 THEN cases END) AS c0,
       max(CASE WHEN {{as_of}} - date = 1 THEN cases END) AS c1,
       max(CASE WHEN {{as_of}} - date = 2 THEN cases END) AS c2,
       max(CASE WHEN {{as_of}} - date = 3 THEN cases END) AS c3,
       max(CASE WHEN {{as_of}} - date = 4 THEN cases END) AS c4,
       max(CASE WHEN {{as_of}} - date = 5 THEN cases END) AS c5,
       max(CASE WHEN {{as_of}} - date = 6 THEN cases END) AS c6,
       max(CASE WHEN {{as_of}} - date = 7 THEN cases END) AS c7,
       max(CASE WHEN {{as_of}} - date = 8 THEN cases END) AS c8,
       max(CASE WHEN {{as_of}} - date = 9 THEN cases END) AS c9,
       max(CASE WHEN {{as_of}} - date = 10 THEN cases END) AS c10
FROM cur
WHERE date BETWEEN {{as_of}} - 10 AND {{as_of}}
GROUP BY state
ORDER BY state
