-- county_flips: reference result in DuckDB SQL over the raw feed.
WITH el AS (
    SELECT CAST(year AS BIGINT) AS year, CAST(CASE WHEN fips = 'NA' THEN '0' ELSE fips END AS BIGINT) AS fips, state, county, candidate, party,
           CAST(CASE WHEN candidatevotes = 'NA' THEN '0' ELSE candidatevotes END AS BIGINT) AS votes
    FROM elections
),
won AS (
    SELECT * FROM el WHERE fips <> 0
    QUALIFY row_number() OVER (PARTITION BY year, fips ORDER BY votes DESC, candidate DESC, party DESC, state DESC, county DESC) = 1
)
SELECT year, fips, state, county, party, previous_year, previous_party
FROM (
    SELECT *, lag(year) OVER w AS previous_year, lag(party) OVER w AS previous_party FROM won WINDOW w AS (PARTITION BY fips ORDER BY year)
)
WHERE party <> previous_party
