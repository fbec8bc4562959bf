-- reload_all: reference result in DuckDB SQL over the raw feeds.
SELECT 'counties' AS table_name, (SELECT count(*) FROM counties) AS rows_read, count(*) AS rows_stored, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT date, state, county FROM counties)
UNION ALL
SELECT 'states' AS table_name, (SELECT count(*) FROM states) AS rows_read, count(*) AS rows_stored, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT date, state FROM states)
UNION ALL
SELECT 'world' AS table_name, (SELECT count(*) FROM world) AS rows_read, count(*) AS rows_stored, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM world)
UNION ALL
SELECT 'world_static_data' AS table_name, (SELECT count(*) FROM world_static_data) AS rows_read, count(*) AS rows_stored, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date
FROM (SELECT DISTINCT * FROM world_static_data)
UNION ALL
SELECT 'elections' AS table_name, (SELECT count(*) FROM elections) AS rows_read, count(*) AS rows_stored, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date
FROM (SELECT * FROM elections)
UNION ALL
SELECT 'gdp' AS table_name, (SELECT count(*) FROM gdp) AS rows_read, count(*) AS rows_stored, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date
FROM (SELECT * FROM gdp WHERE regexp_matches(trim(fips), '^[0-9]+$'))
UNION ALL
SELECT 'employment' AS table_name, (SELECT count(*) FROM employment) AS rows_read, count(*) AS rows_stored, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM employment)
UNION ALL
SELECT 'population' AS table_name, (SELECT count(*) FROM population) AS rows_read, count(*) AS rows_stored, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date
FROM (SELECT * FROM population)
UNION ALL
SELECT 'state_rollup' AS table_name, (SELECT count(*) FROM counties) AS rows_read, count(*) AS rows_stored, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT date, state FROM counties)
