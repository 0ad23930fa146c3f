WITH daily AS ${daily_metrics}, periods AS (
    SELECT (max(trip_date) - INTERVAL 3 MONTH)::DATE AS period_start_date, max(trip_date) AS period_end_date,
        lag(max(trip_date)) OVER (ORDER BY max(trip_date)) AS previous_end
    FROM daily
    GROUP BY date_trunc('month', trip_date)
), totals AS (
    SELECT periods.*, taxi_id, sum(total_trips)::BIGINT AS total_trips,
        sum(total_tips::DECIMAL(24, 6))::DOUBLE AS total_tips,
        sum(total_revenue::DECIMAL(24, 6))::DOUBLE AS total_revenue
    FROM periods JOIN daily ON trip_date BETWEEN period_start_date AND period_end_date
    GROUP BY ALL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY period_end_date ORDER BY total_tips DESC) AS rank_by_total_tips,
        dense_rank() OVER (PARTITION BY period_end_date ORDER BY total_revenue DESC) AS rank_by_total_revenue
    FROM totals
)
SELECT own.* EXCLUDE (previous_end), earlier.rank_by_total_tips AS previous_tip_rank
FROM ranked own LEFT JOIN ranked earlier ON earlier.taxi_id = own.taxi_id AND earlier.period_end_date = own.previous_end
