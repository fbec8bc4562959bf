-- exposed_gdp: reference result in DuckDB SQL over the raw feeds.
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
)
SELECT CAST(sum(dollars) AS BIGINT) AS total_gdp FROM g
WHERE fips IN (SELECT fips FROM cur WHERE date = {{as_of}} - 1 AND cases > {{threshold}} AND fips IS NOT NULL)
