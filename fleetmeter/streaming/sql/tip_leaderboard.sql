WITH taxi_trips AS ${updated_trips}
SELECT * EXCLUDE (tips_pct_of_fare, tips_per_active_day) FROM ${top_tip_earners}
