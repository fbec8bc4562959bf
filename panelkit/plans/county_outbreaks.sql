-- county_outbreaks: every calendar day by as-of joins, then runs of hot days, in DuckDB SQL over the raw feeds.
WITH cur AS (
    SELECT * FROM counties
    QUALIFY row_number() OVER (
        PARTITION BY date, state, county
        ORDER BY loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST
    ) = 1
),
place AS (
    SELECT state, county, min(date) AS first, arg_max(fips, date) FILTER (fips IS NOT NULL) AS fips FROM cur GROUP BY state, county
),
days AS (
    SELECT state, county, fips, CAST(unnest(generate_series(first + 7, (SELECT max(date) FROM cur), INTERVAL 1 DAY)) AS DATE) AS day FROM place
),
week AS (
    SELECT d.*, a.cases, b.cases AS before
    FROM days d ASOF JOIN cur a ON a.state = d.state AND a.county = d.county AND d.day >= a.date
    ASOF JOIN cur b ON b.state = d.state AND b.county = d.county AND d.day - 7 >= b.date
),
hot AS (
    SELECT w.*, 100000 * (cases - before) / p.people AS incidence
    FROM week w JOIN (SELECT fips, max(population2019) AS people FROM population GROUP BY fips) p ON p.fips = w.fips
    WHERE p.people <> 0 AND 100000 * (cases - before) / p.people >= {{threshold}}
),
runs AS (
    SELECT *, sum(begins) OVER (PARTITION BY state, county ORDER BY day) AS run
    FROM (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY state, county ORDER BY day) <= {{gap}} THEN 0 ELSE 1 END AS begins FROM hot)
)
SELECT state, county, min(day) AS start_date, max(day) AS end_date, arg_min(day, {'i': -incidence, 'd': day}) AS peak_date,
       max(incidence) AS peak_incidence, arg_max(cases, day) - arg_min(before, day) AS new_cases
FROM runs GROUP BY state, county, run
