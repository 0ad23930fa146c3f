WITH dated AS (
    SELECT upper(regexp_replace(trim(company, ${white_space}), '[^a-zA-Z0-9 ]', '', 'g')) AS taxi_company,
        trip_start_timestamp::DATE AS day, count(*) AS reported
    FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT taxi_company, unnest(generate_series(min(day), (SELECT max(day) FROM dated), INTERVAL 1 DAY))::DATE AS day
    FROM dated WHERE regexp_matches(taxi_company, '[A-Z0-9]') GROUP BY taxi_company
), silent AS (
    SELECT *, day - row_number() OVER (PARTITION BY taxi_company ORDER BY day)::INT AS run
    FROM calendar ANTI JOIN dated USING (taxi_company, day)
), gaps AS (
    SELECT taxi_company, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
    FROM silent GROUP BY taxi_company, run
)
SELECT taxi_company, gap_start, gap_end, gap_days, count(*) AS reporting_days, sum(reported) / 28 AS baseline_daily_rows,
    gap_end = (SELECT max(day) FROM dated) AS is_open
FROM gaps JOIN dated USING (taxi_company)
WHERE day BETWEEN gap_start - 28 AND gap_start - 1
GROUP BY taxi_company, gap_start, gap_end, gap_days
HAVING count(*) >= 21
