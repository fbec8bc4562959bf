-- region_cases_crosstab: reference result in DuckDB SQL over the raw feeds.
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
both_regions AS (
    SELECT {{label1}} AS region, date, CAST(sum(cases) AS BIGINT) AS total_cases
    FROM cur WHERE state = {{state1}} AND county IN {{names1}} GROUP BY date
    UNION ALL
    SELECT {{label2}} AS region, date, CAST(sum(cases) AS BIGINT) AS total_cases
    FROM cur WHERE state = {{state2}} AND county IN {{names2}} GROUP BY date
)
SELECT region,
       max(CASE WHEN {{as_of}} - date = 0 THEN total_cases END) AS c0,
       max(CASE WHEN {{as_of}} - date = 1 THEN total_cases END) AS c1,
       max(CASE WHEN {{as_of}} - date = 2 THEN total_cases END) AS c2,
       max(CASE WHEN {{as_of}} - date = 3 THEN total_cases END) AS c3,
       max(CASE WHEN {{as_of}} - date = 4 THEN total_cases END) AS c4,
       max(CASE WHEN {{as_of}} - date = 5 THEN total_cases END) AS c5,
       max(CASE WHEN {{as_of}} - date = 6 THEN total_cases END) AS c6,
       max(CASE WHEN {{as_of}} - date = 7 THEN total_cases END) AS c7,
       max(CASE WHEN {{as_of}} - date = 8 THEN total_cases END) AS c8,
       max(CASE WHEN {{as_of}} - date = 9 THEN total_cases END) AS c9,
       max(CASE WHEN {{as_of}} - date = 10 THEN total_cases END) AS c10
FROM both_regions
WHERE date BETWEEN {{as_of}} - 10 AND {{as_of}}
GROUP BY region
ORDER BY region DESC
