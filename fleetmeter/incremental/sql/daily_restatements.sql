WITH old AS ${fleet_days}, new AS (WITH taxi_trips AS ${updated_trips} FROM ${fleet_days})
SELECT trip_date, coalesce(new.total_trips, 0) - coalesce(old.total_trips, 0) AS trips_change,
    coalesce(new.active_taxi_count, 0) - coalesce(old.active_taxi_count, 0) AS taxis_change,
    (coalesce(new.total_revenue, 0)::DECIMAL(24, 6) - coalesce(old.total_revenue, 0)::DECIMAL(24, 6))::DOUBLE
        AS revenue_change
FROM old FULL JOIN new USING (trip_date)
WHERE (trips_change, taxis_change, revenue_change) <> (0, 0, 0)
