-- cohort_lag: reference result in DuckDB SQL over the raw feeds.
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
totals AS (
    SELECT a.winner, c.date, sum(c.cases) AS cases, sum(c.deaths) AS deaths
    FROM cur c JOIN assign a ON c.fips = a.fips
    GROUP BY a.winner, c.date
),
series AS (
    SELECT winner, 'cases' AS measure, date, cases AS total FROM totals
    UNION ALL
    SELECT winner, 'deaths', date, deaths FROM totals
),
lags AS (
    SELECT s.winner, w.winner AS other, s.measure, s.date, s.total, min(o.date) AS reached_on
    FROM series s
    JOIN (SELECT DISTINCT winner FROM assign) w ON w.winner <> s.winner
    LEFT JOIN series o ON o.winner = w.winner AND o.measure = s.measure AND o.total >= s.total
    WHERE s.total > 0
    GROUP BY ALL
)
SELECT winner, other, measure, date, CAST(total AS BIGINT) AS total, reached_on,
       CAST(date_diff('day', reached_on, date) AS INTEGER) AS lag_days
FROM lags
