WITH enrolled AS (
    SELECT DISTINCT ON (taxi_id) *
    FROM (SELECT * REPLACE (trim(taxi_id, ${white_space}) AS taxi_id) FROM pilot_taxis)
    WHERE taxi_id <> '' AND enrolled_on IS NOT NULL AND pilot_group IN ('coached', 'control')
    ORDER BY taxi_id, enrolled_on, pilot_group
), phases AS (
    SELECT enrolled.*,
        coalesce(sum(total_trips) FILTER (trip_date < enrolled_on), 0)::BIGINT AS trips_before,
        coalesce(sum(total_trips) FILTER (trip_date >= enrolled_on), 0)::BIGINT AS trips_after,
        sum(total_driver_earnings) FILTER (trip_date < enrolled_on) / trips_before AS earnings_per_trip_before,
        sum(total_driver_earnings) FILTER (trip_date >= enrolled_on) / trips_after AS earnings_per_trip_after
    FROM enrolled LEFT JOIN ${daily_metrics} daily ON daily.taxi_id = enrolled.taxi_id
        AND trip_date >= enrolled_on - INTERVAL 3 MONTH AND trip_date < enrolled_on + INTERVAL 3 MONTH
    GROUP BY enrolled.taxi_id, pilot_group, enrolled_on
)
SELECT *, earnings_per_trip_after - earnings_per_trip_before AS change,
    avg(change) FILTER (pilot_group = 'control') OVER () AS control_change
FROM phases
