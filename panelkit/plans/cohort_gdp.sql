-- cohort_gdp: reference result in DuckDB SQL over the raw feeds.
WITH g AS (
    SELECT CAST(regexp_replace(fips, '^\s+|\s+$', '', 'g') AS BIGINT) AS fips,
           regexp_replace(county, '^\s+|\s+$', '', 'g') AS county,
           CASE WHEN dollars IS NULL THEN NULL
                WHEN dollars = '(NA)' THEN 0
                ELSE CAST(replace(dollars, ',', '') AS BIGINT) END AS dollars
    FROM gdp
    WHERE regexp_matches(regexp_replace(fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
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
cohort AS (SELECT fips FROM winners WHERE winner = {{candidate}})
SELECT CAST(sum(dollars) AS BIGINT) AS total_gdp FROM g WHERE fips IN (SELECT fips FROM cohort)
