WITH raw AS (
    SELECT taxi_id, count(*) AS raw_rows, count(*) FILTER (len(broken) > 0) AS rejected_rows
    FROM (SELECT trim(taxi_id, ${white_space}) AS taxi_id, broken FROM ${judged_trips})
    WHERE taxi_id <> ''
    GROUP BY ALL
), staged AS (
    SELECT taxi_id, count(*) AS staged_rows, count(DISTINCT trip_date) AS daily_rows,
        count(DISTINCT (trip_date, unique_key)) AS daily_trips, sum(revenue)::DOUBLE AS revenue
    FROM ${priced_trips}
    GROUP BY ALL
), sessions AS (
    SELECT taxi_id, count(*) AS session_rows FROM ${work_sessions} GROUP BY ALL
), filled AS (
    SELECT taxi_id, coalesce(COLUMNS(* EXCLUDE taxi_id), 0)
    FROM raw LEFT JOIN staged USING (taxi_id) LEFT JOIN sessions USING (taxi_id)
)
SELECT taxi_id, raw_rows, rejected_rows, raw_rows - rejected_rows - staged_rows AS duplicate_rows, staged_rows,
    daily_rows, daily_trips, session_rows, staged_rows AS session_trips,
    revenue AS staged_revenue, revenue AS daily_revenue
FROM filled
