-- county_source_coverage: reference result in DuckDB SQL over the raw feeds.
WITH known AS (
    SELECT fips, county, 'counties' AS source FROM counties
    UNION ALL SELECT fips, county, 'population' FROM population
    UNION ALL SELECT fips, NULL, 'employment' FROM employment
    UNION ALL SELECT CAST(trim(fips) AS BIGINT), county, 'gdp' FROM gdp WHERE regexp_matches(trim(fips), '^[0-9]+$')
    UNION ALL SELECT CAST(CASE WHEN fips = 'NA' THEN '0' ELSE fips END AS BIGINT), county, 'elections' FROM elections
),
named AS (
    SELECT fips, source, regexp_replace(lower(regexp_replace(county, '^\s+|\s+$', '', 'g')), ' (county|parish)$', '') AS name
    FROM known WHERE fips <> 0
)
SELECT fips, bool_or(source = 'counties') AS in_counties, bool_or(source = 'population') AS in_population,
       bool_or(source = 'employment') AS in_employment, bool_or(source = 'gdp') AS in_gdp, bool_or(source = 'elections') AS in_elections,
       coalesce(list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)), []) AS names
FROM named GROUP BY fips
