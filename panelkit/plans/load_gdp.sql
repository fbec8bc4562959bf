-- load_gdp: reference result in DuckDB SQL over the raw feeds.
WITH g AS (
    SELECT CAST(regexp_replace(fips, '^\s+|\s+$', '', 'g') AS BIGINT) AS fips,
           regexp_replace(county, '^\s+|\s+$', '', 'g') AS county,
           CASE WHEN dollars IS NULL THEN NULL
                WHEN dollars = '(NA)' THEN 0
                ELSE CAST(replace(dollars, ',', '') AS BIGINT) END AS dollars
    FROM gdp
    WHERE regexp_matches(regexp_replace(fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
)
SELECT * FROM g
