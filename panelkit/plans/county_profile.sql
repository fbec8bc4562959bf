-- county_profile: reference result in DuckDB SQL over the raw feeds.
WITH g AS (
    SELECT CAST(regexp_replace(fips, '^\s+|\s+$', '', 'g') AS BIGINT) AS fips,
           regexp_replace(county, '^\s+|\s+$', '', 'g') AS county,
           CASE WHEN dollars IS NULL THEN NULL
                WHEN dollars = '(NA)' THEN 0
                ELSE CAST(replace(dollars, ',', '') AS BIGINT) END AS dollars
    FROM gdp
    WHERE regexp_matches(regexp_replace(fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
),
cur AS (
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
dollars AS (SELECT fips, CAST(sum(dollars) AS BIGINT) AS dollars FROM g GROUP BY fips),
win AS (SELECT fips, max(winner) AS winner FROM winners GROUP BY fips),
latest AS (
    SELECT fips, cases, deaths FROM (
        SELECT *, row_number() OVER (PARTITION BY fips ORDER BY date DESC, loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
        FROM cur WHERE date <= {{as_of}} AND fips IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.fips, p.state, p.county, p.population2019, d.dollars, w.winner, l.cases, l.deaths,
       100000 * l.cases / NULLIF(p.population2019, 0) AS cases_per_100k
FROM population p
LEFT JOIN dollars d ON d.fips = p.fips
LEFT JOIN win w ON w.fips = p.fips
LEFT JOIN latest l ON l.fips = p.fips
ORDER BY p.fips
