WITH days AS ${fleet_days}
SELECT own.trip_date, own.is_holiday, own.total_trips, count(earlier.total_trips) AS baseline_days,
    avg(earlier.total_trips) AS baseline_trips, stddev_samp(earlier.total_trips) AS baseline_stddev,
    (own.total_trips - baseline_trips) / nullif(baseline_stddev, 0) AS z_score,
    avg(earlier.total_trips) FILTER ((own.trip_date - earlier.trip_date) % 7 = 0) AS same_weekday_trips,
    own.total_trips / same_weekday_trips - 1 AS pct_change_same_weekday
FROM days own LEFT JOIN days earlier ON own.trip_date - earlier.trip_date BETWEEN 1 AND 28 AND earlier.is_holiday = 0
GROUP BY own.trip_date, own.is_holiday, own.total_trips
