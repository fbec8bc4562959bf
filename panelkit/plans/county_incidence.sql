-- county_incidence: the latest report up to each day by an as-of join, in DuckDB SQL over the raw feeds.
WITH cur AS (
    SELECT * FROM counties
    QUALIFY row_number() OVER (
        PARTITION BY date, state, county
        ORDER BY loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST
    ) = 1
),
days AS (
    SELECT state, county, CAST(unnest(generate_series({{start}}, {{end}}, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT state, county FROM cur)
),
now AS (
    SELECT d.day, d.state, d.county, c.fips, c.cases, c.date = d.day AS reported
    FROM days d ASOF JOIN cur c ON c.state = d.state AND c.county = d.county AND d.day >= c.date
),
week AS (
    SELECT n.*, n.cases - c.cases AS new_cases_7d
    FROM now n ASOF LEFT JOIN cur c ON c.state = n.state AND c.county = n.county AND n.day - 7 >= c.date
)
SELECT w.day AS date, w.state, w.county, w.fips, w.cases, w.reported, w.new_cases_7d,
       100000 * w.new_cases_7d / NULLIF(p.population2019, 0) AS incidence
FROM week w LEFT JOIN (SELECT fips, max(population2019) AS population2019 FROM population GROUP BY fips) p ON p.fips = w.fips
