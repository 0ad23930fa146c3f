SELECT period_start_date, period_end_date, taxi_id, rank_by_total_tips, total_tips, total_trips, active_days,
    tips_per_trip, tips_pct_of_fare, tips_per_active_day
FROM ${top_earners}
WHERE rank_by_total_tips <= 100
