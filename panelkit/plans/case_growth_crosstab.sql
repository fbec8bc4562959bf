-- case_growth_crosstab: reference result in DuckDB SQL over the raw feeds.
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
),
r AS (SELECT date, state, CAST(round(100 * (cases - previous_day) / NULLIF(previous_day, 0)) AS BIGINT) AS rate FROM g),
tab AS (SELECT state,
       max(CASE WHEN {{as_of}} - date = 0 THEN rate END) AS c0,
       max(CASE WHEN {{as_of}} - date = 1 THEN rate END) AS c1,
       max(CASE WHEN {{as_of}} - date = 2 THEN rate END) AS c2,
       max(CASE WHEN {{as_of}} - date = 3 THEN rate END) AS c3,
       max(CASE WHEN {{as_of}} - date = 4 THEN rate END) AS c4,
       max(CASE WHEN {{as_of}} - date = 5 THEN rate END) AS c5,
       max(CASE WHEN {{as_of}} - date = 6 THEN rate END) AS c6,
       max(CASE WHEN {{as_of}} - date = 7 THEN rate END) AS c7,
       max(CASE WHEN {{as_of}} - date = 8 THEN rate END) AS c8,
       max(CASE WHEN {{as_of}} - date = 9 THEN rate END) AS c9,
       max(CASE WHEN {{as_of}} - date = 10 THEN rate END) AS c10
FROM r
WHERE date BETWEEN {{as_of}} - 10 AND {{as_of}}
GROUP BY state
ORDER BY state)
SELECT * FROM tab ORDER BY coalesce(CASE WHEN c0 IS NOT NULL THEN 0 END, CASE WHEN c1 IS NOT NULL THEN 1 END, CASE WHEN c2 IS NOT NULL THEN 2 END, CASE WHEN c3 IS NOT NULL THEN 3 END, CASE WHEN c4 IS NOT NULL THEN 4 END, CASE WHEN c5 IS NOT NULL THEN 5 END, CASE WHEN c6 IS NOT NULL THEN 6 END, CASE WHEN c7 IS NOT NULL THEN 7 END, CASE WHEN c8 IS NOT NULL THEN 8 END, CASE WHEN c9 IS NOT NULL THEN 9 END, CASE WHEN c10 IS NOT NULL THEN 10 END) ASC NULLS LAST, coalesce(c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10) ASC NULLS LAST, state ASC
