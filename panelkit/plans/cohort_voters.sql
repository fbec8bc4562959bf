-- cohort_voters: reference result in DuckDB SQL over the raw feeds.
WITH el AS (
    SELECT CAST(year AS BIGINT) AS year, state, state_po AS state_abbreviation, county,
           CAST(CASE WHEN fips = 'NA' THEN '0' ELSE fips END AS BIGINT) AS fips,
           office, candidate, party,
           CAST(CASE WHEN candidatevotes = 'NA' THEN '0' ELSE candidatevotes END AS BIGINT) AS votes,
           CAST(CASE WHEN totalvotes = 'NA' THEN '0' ELSE totalvotes END AS BIGINT) AS total_votes,
           version
    FROM elections
),
grp AS (
    SELECT state, county, fips, total_votes, candidate AS winner
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY state, county, fips, total_votes ORDER BY votes DESC NULLS LAST, candidate DESC
        ) AS rn
        FROM el WHERE year = {{year}}
    )
    WHERE rn = 1
)
SELECT CAST(sum(total_votes) AS BIGINT) AS total_votes FROM grp WHERE winner = {{candidate}}
