-- reporting_delays: each wait chosen on its own, in DuckDB SQL over the raw feed.
WITH waits AS (SELECT unnest([1, 2, 3, 7, 14, 30]) AS wait_days),
final AS (
    SELECT date, state, county, arg_max(cases, {'l': loaded_at, 'c': cases}) AS cases FROM counties GROUP BY date, state, county
),
known AS (
    SELECT date, wait_days, state, county, arg_max(cases, {'l': loaded_at, 'c': cases}) AS cases
    FROM counties, waits WHERE loaded_at AT TIME ZONE 'UTC' < date + wait_days + 1 GROUP BY date, wait_days, state, county
),
a AS (SELECT date, count(*) AS reports_final, CAST(sum(cases) AS BIGINT) AS cases_final FROM final GROUP BY date),
b AS (SELECT date, wait_days, count(*) AS reports_known, CAST(sum(cases) AS BIGINT) AS cases_known FROM known GROUP BY date, wait_days)
SELECT a.date, w.wait_days, coalesce(reports_known, 0) AS reports_known, reports_final, coalesce(cases_known, 0) AS cases_known, cases_final,
       100 * coalesce(cases_known, 0) / NULLIF(cases_final, 0) AS percentage
FROM a CROSS JOIN waits w LEFT JOIN b ON b.date = a.date AND b.wait_days = w.wait_days
WHERE a.date + w.wait_days <= (SELECT CAST(max(loaded_at) AT TIME ZONE 'UTC' AS DATE) FROM counties)
