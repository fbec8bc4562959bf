-- allocate_tests: reference result in DuckDB SQL over the raw feeds.
WITH latest AS (SELECT max(date) AS as_of FROM counties),
cur AS (
    SELECT state, county, date, fips, cases
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY date, state, county
            ORDER BY loaded_at DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST
        ) AS rn
        FROM counties
    )
    WHERE rn = 1 AND county <> 'Unknown'
),
fresh AS (
    SELECT state, county, arg_max(struct_pack(f := fips), date).f AS fips,
           greatest(arg_max(cases, date) - coalesce(arg_max(cases, date) FILTER (WHERE date <= as_of - 7), 0), 0)::HUGEINT AS n
    FROM cur, latest
    GROUP BY state, county
),
quotas AS (
    SELECT *, {{tests}} * n // nullif(sum(n) OVER (), 0)::HUGEINT AS base, {{tests}} * n % nullif(sum(n) OVER (), 0)::HUGEINT AS rest
    FROM fresh
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY rest DESC, n DESC, state, county) AS place, {{tests}} - sum(base) OVER () AS left_over
    FROM quotas
)
SELECT state, county, fips, CAST(n AS BIGINT) AS new_cases_7d,
       CAST(coalesce(base + CASE WHEN place <= left_over THEN 1 ELSE 0 END, 0) AS BIGINT) AS tests
FROM ranked
