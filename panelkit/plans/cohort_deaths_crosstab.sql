-- cohort_deaths_crosstab: reference result in DuckDB SQL over the raw feeds.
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
el AS (
    SELECT CAST(year AS BIGINT) AS year, state, state_po AS state_abbreviation, county,
           CAST(CASE WHEN fips = 'NA' THEN '0' ELSE fips END AS BIGINT) AS fips,
           office, candidate, party,
           CAST(CASE WHEN candidatevotes = 'NA' THEN '0' ELSE candidatevotes END AS BIGINT) AS votes,
           CAST(CASE WHEN totalvotes = 'NA' THEN '0' ELSE totalvotes END AS BIGINT) AS total_votes,
           version
    FROM elections
),
winners AS (
    SELECT fips, candidate AS winner
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY year, state, county, fips ORDER BY votes DESC NULLS LAST, candidate DESC
        ) AS rn
        FROM el WHERE year = {{year}}
    )
    WHERE rn = 1
),
areas AS (
    SELECT {{label1}} AS area, date, CAST(sum(deaths) AS BIGINT) AS total_deaths
    FROM cur WHERE fips IN (SELECT fips FROM winners WHERE winner = {{candidate1}}) AND date >= {{as_of}} - 10
    GROUP BY date
    UNION ALL
    SELECT {{label2}} AS area, date, CAST(sum(deaths) AS BIGINT) AS total_deaths
    FROM cur WHERE fips IN (SELECT fips FROM winners WHERE winner = {{candidate2}}) AND date >= {{as_of}} - 10
    GROUP BY date
)
SELECT area,
       max(CASE WHEN {{as_of}} - date = 0 THEN total_deaths END) AS c0,
       max(CASE WHEN {{as_of}} - date = 1 THEN total_deaths END) AS c1,
       max(CASE WHEN {{as_of}} - date = 2 THEN total_deaths END) AS c2,
       max(CASE WHEN {{as_of}} - date = 3 THEN total_deaths END) AS c3,
       max(CASE WHEN {{as_of}} - date = 4 THEN total_deaths END) AS c4,
       max(CASE WHEN {{as_of}} - date = 5 THEN total_deaths END) AS c5,
       max(CASE WHEN {{as_of}} - date = 6 THEN total_deaths END) AS c6,
       max(CASE WHEN {{as_of}} - date = 7 THEN total_deaths END) AS c7,
       max(CASE WHEN {{as_of}} - date = 8 THEN total_deaths END) AS c8,
       max(CASE WHEN {{as_of}} - date = 9 THEN total_deaths END) AS c9,
       max(CASE WHEN {{as_of}} - date = 10 THEN total_deaths END) AS c10
FROM areas
WHERE date BETWEEN {{as_of}} - 10 AND {{as_of}}
GROUP BY area
ORDER BY area DESC
