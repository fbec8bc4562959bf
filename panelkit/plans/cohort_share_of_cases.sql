-- cohort_share_of_cases: reference result in DuckDB SQL over the raw feeds.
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
assign AS (SELECT DISTINCT fips, winner FROM winners),
national AS (SELECT date, CAST(sum(cases) AS BIGINT) AS national_cases FROM cur GROUP BY date),
cohort AS (
    SELECT a.winner, c.date, CAST(sum(c.cases) AS BIGINT) AS cohort_cases
    FROM cur c JOIN assign a ON c.fips = a.fips
    GROUP BY a.winner, c.date
)
SELECT k.winner, k.date, k.cohort_cases, n.national_cases,
       100 * CAST(k.cohort_cases AS DOUBLE) / NULLIF(CAST(n.national_cases AS DOUBLE), 0) AS share
FROM cohort k JOIN national n ON k.date = n.date
ORDER BY k.winner, k.date DESC
