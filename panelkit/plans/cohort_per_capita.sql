-- cohort_per_capita: reference result in DuckDB SQL over the raw feeds.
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
    SELECT year, state, county, fips, candidate AS winner, votes AS winning_votes
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY year, state, county, fips ORDER BY votes DESC NULLS LAST, candidate DESC
        ) AS rn
        FROM el
        WHERE year = {{year}}
    )
    WHERE rn = 1
),
cohort AS (SELECT fips FROM winners WHERE winner = {{candidate}}),
trend AS (SELECT date, CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(deaths) AS BIGINT) AS total_deaths
FROM cur WHERE fips IN (SELECT fips FROM cohort) AND date >= {{as_of}} - 10
GROUP BY date),
pop AS (SELECT sum(population2019) AS p FROM population WHERE fips IN (SELECT fips FROM cohort))
SELECT date, total_cases, total_deaths,
       total_cases / NULLIF((SELECT p FROM pop), 0) AS per_capita_cases,
       total_deaths / NULLIF((SELECT p FROM pop), 0) AS per_capita_deaths
FROM trend ORDER BY date DESC
