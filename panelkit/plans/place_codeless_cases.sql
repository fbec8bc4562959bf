-- place_codeless_cases: reference result in DuckDB SQL over the raw feeds.
WITH cur AS (
    SELECT * FROM counties
    QUALIFY row_number() OVER (
        PARTITION BY date, state, county
        ORDER BY loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST
    ) = 1
),
weights AS (
    SELECT state, fips, sum(population2019) / sum(sum(population2019)) OVER (PARTITION BY state) AS weight
    FROM population GROUP BY state, fips
),
parts AS (
    SELECT date, fips, cases AS rc, coalesce(deaths, 0) AS rd, 0.0::DOUBLE AS pc, 0.0::DOUBLE AS pd FROM cur WHERE fips IS NOT NULL
    UNION ALL
    SELECT c.date, w.fips, 0, 0, c.cases * coalesce(w.weight, 1), coalesce(c.deaths, 0) * coalesce(w.weight, 1)
    FROM cur c LEFT JOIN weights w ON w.state = c.state WHERE c.fips IS NULL
)
SELECT date, fips, CAST(sum(rc) AS BIGINT) AS reported_cases, CAST(sum(rd) AS BIGINT) AS reported_deaths, sum(pc) AS placed_cases, sum(pd) AS placed_deaths
FROM parts GROUP BY date, fips
HAVING sum(pc) <> 0 OR sum(pd) <> 0 OR (fips, date) IN (SELECT (fips, date) FROM cur)
