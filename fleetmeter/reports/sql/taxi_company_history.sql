WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY trip_date)
        - row_number() OVER (PARTITION BY taxi_id, taxi_company ORDER BY trip_date) AS island
    FROM ${daily_metrics}
    WHERE taxi_company IS NOT NULL
)
SELECT taxi_id, row_number() OVER spells AS spell_no, taxi_company, lag(taxi_company) OVER spells AS previous_company,
    min(trip_date) AS valid_from, lead(min(trip_date)) OVER spells AS valid_to, max(trip_date) AS last_active_date,
    count(*) AS active_days, sum(total_trips)::BIGINT AS total_trips
FROM days
GROUP BY taxi_id, taxi_company, island
WINDOW spells AS (PARTITION BY taxi_id ORDER BY min(trip_date))
